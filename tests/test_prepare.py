import datetime as dt

from pyspark.sql import functions as F

from revlens.functions.dates import epoch_to_date, hour_start, parse_review_time
from revlens.functions.numeric import round_half_even
from revlens.operators import prepare
from revlens.sources.tables import REVIEW_SCHEMA


def _reviews(spark, rows):
    return spark.createDataFrame(rows, REVIEW_SCHEMA)


def _row(i, overall, text="Fine book", summary="Nice", epoch=1399248000, asin="B000000001"):
    return (i, asin, "[0, 0]", overall, text, "05 5, 2014", "A1", "Someone", summary, epoch)


def test_rating_thresholds_and_labels(spark):
    rows = [_row(1, None), _row(2, 0), _row(3, 2), _row(4, 3), _row(5, 4), _row(6, 9)]
    got = {r.review_id: r.sentiment_label
           for r in prepare.labelled_reviews(_reviews(spark, rows)).collect()}
    assert got == {2: 0, 3: 0, 5: 1, 6: 1}


def test_incomplete_rows_are_dropped_but_blank_text_passes(spark):
    rows = [_row(1, 5, text=None), _row(2, 5, text=""), _row(3, 5, summary=""),
            _row(4, 5, summary=None), _row(5, 5, text="   "), _row(6, 1)]
    got = sorted(r.review_id for r in prepare.usable_reviews(_reviews(spark, rows)).collect())
    assert got == [5, 6]


def test_copies_count_once(spark):
    rows = [_row(1, 5), _row(1, 5), _row(2, 1), _row(2, 1), _row(2, 1)]
    df = prepare.prepared_reviews(_reviews(spark, rows))
    assert sorted(r.review_id for r in df.collect()) == [1, 2]


def test_full_review_and_date(spark):
    df = prepare.prepared_reviews(_reviews(spark, [_row(7, 4, text="<b>Body</b>", summary="Head ")]))
    r = df.first()
    assert r.fullReview == "Head  <b>Body</b>"
    assert r.review_date == dt.date(2014, 5, 5)


def test_dates_ignore_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(1399248000,), (-1,), (None,)], "e bigint")
        got = [r.d for r in df.select(epoch_to_date("e").alias("d")).collect()]
        assert got == [dt.date(2014, 5, 5), dt.date(1969, 12, 31), None]
        ts = spark.createDataFrame([(dt.datetime(2014, 7, 24, 10, 59, 59, tzinfo=dt.timezone.utc),)], "t timestamp")
        h = ts.select(F.unix_seconds(hour_start("t")).alias("h")).first().h
        assert h == int(dt.datetime(2014, 7, 24, 10, tzinfo=dt.timezone.utc).timestamp())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_review_time_parsing(spark):
    df = spark.createDataFrame([("02 7, 2013",), ("2 17, 2013",), ("13 7, 2013",), ("02 30, 2013",),
                                ("002 7, 2013",), ("02 7, 13",), (None,), ("02 7, 2013 ",)], "s string")
    got = [r.d for r in df.select(parse_review_time("s").alias("d")).collect()]
    assert got == [dt.date(2013, 2, 7), dt.date(2013, 2, 17), None, None, None, None, None, None]


def test_documents_drop_text_that_cleans_to_nothing(spark):
    rows = [_row(1, 5, text="10/10 !!!", summary="5*"), _row(2, 1, text="Bad!", summary="1/5")]
    got = [(r.review_id, r.cleanedText) for r in prepare.documents(_reviews(spark, rows)).collect()]
    assert got == [(2, "bad")]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.0625,), (0.0635,), (2.5,), (None,)], "x double")
    got = [r.r for r in df.select(round_half_even("x", 3).alias("r")).collect()]
    assert got[:2] == [0.062, 0.064] and got[3] is None
    assert df.select(round_half_even("x", 0).alias("r")).collect()[2].r == 2.0


def test_day_of_follows_the_column_type(spark):
    df = spark.createDataFrame([("02 7, 2013", 1360195200)], "text string, seconds long").withColumn(
        "day", F.to_date(F.lit("2013-02-07"))).withColumn("moment", F.col("day").cast("timestamp"))
    days = df.select(*[prepare.day_of(df, c).alias(c) for c in df.columns]).first()
    assert {str(d) for d in days} == {"2013-02-07"}
