"""The plans stay JVM-side and read only what they need."""

import pytest

from revlens.plans import evaluation, exploration, preparation, text_features

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")

NATIVE_JOBS = [
    preparation.drop_neutral, preparation.clean_review_text, preparation.cleanable_reviews,
    preparation.review_quality_checks, preparation.cleaning_funnel,
    exploration.sentiment_by_rating, exploration.product_review_stats, exploration.monthly_volume,
    text_features.vocabulary, text_features.tfidf_long, text_features.top_terms_by_sentiment,
    evaluation.model_comparison, evaluation.best_model_insights, evaluation.product_sentiment,
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


def test_filters_reach_the_scan_and_columns_are_pruned(spark, small_dir):
    plan = _plan(preparation.drop_neutral(spark, small_dir))
    assert "PushedFilters: [IsNotNull(overall)" in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "reviewerName" not in scan and "helpful" not in scan


def test_deduplication_is_hash_based(spark, small_dir):
    for job in (preparation.drop_neutral, text_features.vocabulary, evaluation.model_comparison):
        plan = _plan(job(spark, small_dir))
        assert "SortAggregate" not in plan
