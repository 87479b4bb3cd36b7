"""Product reports over a stream equal scoring the same messages in one batch."""

import os
from collections import Counter

from revlens.operators import models
from revlens.plans import training
from revlens.streaming import incoming


def test_product_reports_equal_batch_scoring(spark, small_dir):
    by_product = incoming.score_incoming_by_product(spark, small_dir).collect()
    by_hour = incoming.stream_sentiment_by_product_hour(spark, small_dir).collect()

    texts = spark.read.parquet(os.path.join(small_dir, "incoming_texts.parquet"))
    messages = incoming.first_deliveries(texts).where("asin is not null")
    n_texts, n_positive = Counter(), Counter()
    for r in models.score_text(messages, *training.load_models(spark, small_dir)).collect():
        hour = (r.sent_at or r.received_at).replace(minute=0, second=0, microsecond=0)
        for key in (r.asin, (r.asin, hour)):
            n_texts[key] += 1
            n_positive[key] += r.sentiment == "Positive"

    got = {r.asin: (r.n_texts, r.n_positive) for r in by_product}
    got |= {(r.asin, r.hour_start.replace(tzinfo=None)): (r.n_texts, r.n_positive) for r in by_hour}
    assert got and got == {key: (n, n_positive[key]) for key, n in n_texts.items()}
    assert all(abs(r.pct_positive - 100 * r.n_positive / r.n_texts) < 1e-9 for r in by_hour)
