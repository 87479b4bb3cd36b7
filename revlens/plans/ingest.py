"""Jobs that load landed CSV review exports and merge them into reviews."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.operators import history, merge, prepare
from revlens.sources import landed_csv, storage, tables

INGESTED_COLUMNS = ("file_name", "line_no", *tables.REVIEW_COLUMNS)


def parse_landed(spark: SparkSession, data_dir: str):
    """(scanned lines, classified records) of the landed files."""
    scanned = landed_csv.scan_landed_lines(tables.review_lines(spark, data_dir))
    return scanned, landed_csv.classify_records(scanned)


def ingest_landed(classified: DataFrame, out_dir: str) -> DataFrame:
    """Write loaded and quarantined records, replacing both tables.

    classified covers all landed files, so each file is in the tables once, as
    it was landed last. Returns the loaded table."""
    loaded = landed_csv.loaded_records(classified)
    bad = landed_csv.quarantined_records(classified)
    for df, name in ((loaded, "records"), (bad, "quarantine")):
        df.write.mode("overwrite").parquet(posixpath.join(out_dir, name))
    spark = classified.sparkSession
    return spark.read.parquet(posixpath.join(out_dir, "records")).select(*INGESTED_COLUMNS)


def review_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed review rows of the landed files (bad records quarantined)."""
    _, classified = parse_landed(spark, data_dir)
    classified = classified.persist()
    try:
        out = storage.job_dir(spark, data_dir, "tables", "landed")
        return ingest_landed(classified, out)
    finally:
        classified.unpersist()


def csv_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: lines, loaded records, quarantined records by reason, skipped headers and blank lines."""
    return landed_csv.reject_counts(landed_csv.scan_landed_lines(tables.review_lines(spark, data_dir)))


def merge_review_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed files (bad records quarantined, each file once), upsert
    the loaded records into the review table and write the result."""
    stored = prepare.distinct_records(tables.reviews(spark, data_dir))
    _, classified = parse_landed(spark, data_dir)
    classified = classified.persist()
    try:
        records = ingest_landed(classified, storage.job_dir(spark, data_dir, "tables", "landed"))
    finally:
        classified.unpersist()
    next_id = (stored.agg(F.max("review_id")).first()[0] or 0) + 1
    merged = merge.upsert_reviews(stored, records, next_id)
    out = storage.job_dir(spark, data_dir, "tables", "reviews_merged")
    return storage.write_table(merged, out)


def review_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each review that stored and landed exports show, written as a table."""
    _, classified = parse_landed(spark, data_dir)
    versions = history.review_versions(tables.reviews(spark, data_dir), landed_csv.loaded_records(classified))
    return storage.write_table(versions, storage.job_dir(spark, data_dir, "tables", "review_history"))
