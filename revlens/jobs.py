"""All jobs by name, for running them from the command line."""

from __future__ import annotations

from revlens.plans import (evaluation, exploration, ingest, preparation, scoring,
                           text_features, training)
from revlens.streaming import incoming

_JOBS = (
    preparation.dataset_overview, preparation.preview_reviews, preparation.dedupe_reviews,
    preparation.five_core_reviews, preparation.date_column_profile, preparation.drop_incomplete,
    preparation.drop_neutral, preparation.full_review, preparation.label_reviews,
    preparation.prepare_labelled_reviews, preparation.review_dates, preparation.clean_review_text,
    preparation.cleanable_reviews, preparation.review_quality_checks, preparation.cleaning_funnel,
    exploration.sentiment_by_rating, exploration.sentiment_counts, exploration.rating_histogram,
    exploration.sentiment_share, exploration.rating_sentiment_crosstab, exploration.monthly_volume,
    exploration.monthly_sentiment_trend, exploration.product_review_stats,
    exploration.sentiment_turning_points, exploration.product_complaint_phrases,
    text_features.tokenize_reviews, text_features.remove_stopwords, text_features.vocabulary,
    text_features.vocabulary_size, text_features.term_counts_long, text_features.idf_weights,
    text_features.tfidf_long, text_features.top_terms_by_sentiment, text_features.train_test_split,
    training.sentiment_training_run, training.training_with_train_only_features,
    training.train_logistic_model, training.train_random_forest, training.tune_logistic_model,
    training.logistic_term_weights, training.feature_rows_summary,
    evaluation.accuracy_by_model, evaluation.weighted_f1, evaluation.weighted_precision,
    evaluation.weighted_recall, evaluation.auc_roc, evaluation.approx_auc_roc,
    evaluation.choose_decision_threshold, evaluation.calibrate_confidence, evaluation.confusion_matrix, evaluation.classification_report,
    evaluation.model_comparison, evaluation.select_best_model, evaluation.misclassified_rows,
    evaluation.prediction_confidence, evaluation.actual_vs_predicted, evaluation.misclassified_count,
    evaluation.predicted_share, evaluation.product_sentiment, evaluation.first_products,
    evaluation.rating_prediction_corr, evaluation.rating_prediction_crosstab,
    evaluation.misclassified_examples, evaluation.best_model_insights, evaluation.export_scored_rows,
    scoring.predict_text_batch, scoring.probe_tone_agreement, scoring.evaluate_on_new_exports,
    scoring.run_summary,
    ingest.review_csv_ingest, ingest.csv_reject_counts, ingest.merge_review_export,
    ingest.review_history,
    incoming.stream_dedupe_texts, incoming.predict_text_stream, incoming.stream_featurize_texts,
    incoming.stream_hourly_text_volume, incoming.score_incoming_by_product,
    incoming.stream_sentiment_by_product_hour,
)


def all_jobs() -> dict:
    """name -> job(spark, data_dir) for every job of the library."""
    return {job.__name__: job for job in _JOBS}
