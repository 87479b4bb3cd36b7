"""revlens: review sentiment analytics on Spark.

Composable DataFrame operators that load, clean and label rated product
reviews, build TF-IDF features, train and compare logistic-regression and
random-forest classifiers, report on ratings, trends, products and model
errors, and score new text from tables or streams.

Layout:
    functions/  Column-level expressions (text cleaning, dates, rounding).
    sources/    Readers and writers: parquet tables, landed CSV lines, sinks.
    operators/  DataFrame -> DataFrame building blocks.
    plans/      End-to-end jobs of the form job(spark, data_dir) -> DataFrame.
    streaming/  Structured Streaming jobs over incoming review text.
"""

__version__ = "0.1.0"
