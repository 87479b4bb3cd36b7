"""Every job that has an expected-result SQL constant (NAME_SQL beside the
job `name`) returns the same rows as DuckDB running that SQL over the same
parquet tables."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from revlens.plans import evaluation, exploration, preparation, scoring, text_features, training
from revlens.streaming import incoming

MODULES = (preparation, exploration, text_features, evaluation, training, scoring, incoming)
TABLES = ("reviews", "review_lines", "incoming_texts", "model_scores", "probe_texts")


def _cases():
    for m in MODULES:
        for attr in dir(m):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                yield pytest.param(m, attr[:-4].lower(), getattr(m, attr), id=attr[:-4].lower())


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _duck(sql, data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    return [d[0] for d in cur.description], [tuple(_norm(x) for x in r) for r in cur.fetchall()]


@pytest.mark.parametrize("module,name,sql", list(_cases()))
def test_job_matches_expected_sql(spark, data_root, module, name, sql):
    data_dir = os.path.join(data_root, "sf0.01")
    df = getattr(module, name)(spark, data_dir)
    ours = [tuple(_norm(x) for x in r) for r in df.collect()]
    cols, theirs = _duck(sql, data_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert Counter(ours) == Counter(theirs)


SETTINGS_SENSITIVE = [
    (preparation, "review_dates", preparation.REVIEW_DATES_SQL),
    (preparation, "review_quality_checks", preparation.REVIEW_QUALITY_CHECKS_SQL),
    (exploration, "monthly_sentiment_trend", exploration.MONTHLY_SENTIMENT_TREND_SQL),
    (incoming, "stream_hourly_text_volume", incoming.STREAM_HOURLY_TEXT_VOLUME_SQL),
]


@pytest.mark.parametrize("module,name,sql", SETTINGS_SENSITIVE, ids=[c[1] for c in SETTINGS_SENSITIVE])
def test_results_do_not_depend_on_session_settings(spark, data_root, module, name, sql):
    data_dir = os.path.join(data_root, "sf0.001")
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    old_ansi = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        df = getattr(module, name)(spark, data_dir)
        ours = Counter(tuple(_norm(x) for x in r) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", old_tz)
        spark.conf.set("spark.sql.ansi.enabled", old_ansi)
    _, theirs = _duck(sql, data_dir)
    assert ours == Counter(theirs)
