"""Streams of incoming review text: de-duplication, scoring, featurising and
hourly volume.

Messages can be delivered again (same text_id and content, later
received_at). Each job runs a file-source stream with a checkpoint and a
foreachBatch writer that:

1. keeps, per text_id, the earliest delivery within the micro-batch;
2. drops text_ids already written by earlier micro-batches (an anti join
   against a table of seen ids, kept in hash buckets);
3. writes its rows to `<output>/batch=<id>` with overwrite, so a micro-batch
   that is run again after a failure replaces its own rows.

The result is the same whatever the micro-batch boundaries, and a stopped
job resumes from its checkpoint with no loss and no duplicates. Late rows
are never dropped: every aggregate is the sum of per-batch partial counts,
folded when the output is read.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.functions.dates import hour_start
from revlens.functions.text import clean_text, remove_stop_words, tokenize
from revlens.operators import models
from revlens.plans import sql_fragments as _q
from revlens.sources import storage, tables

MESSAGE_COLUMNS = ("text_id", "sent_at", "received_at", "channel", "asin", "text")
LATE_AFTER_SECONDS = 3600


def incoming_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming read of incoming messages from a parquet folder, or from
    one parquet file (its folder is watched for that file name only)."""
    reader = spark.readStream.schema(tables.INCOMING_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if storage.is_dir(spark, source):
        return reader.parquet(source)
    folder, name = posixpath.split(source.rstrip("/"))
    return reader.option("pathGlobFilter", name).parquet(folder)


def channel_name(c="channel"):
    """Channel trimmed and lower-cased."""
    return F.lower(F.trim(F.col(c)))


def event_time():
    """When the message was written: sent_at, or received_at when unknown."""
    return F.coalesce(F.col("sent_at"), F.col("received_at"))


def first_deliveries(batch: DataFrame) -> DataFrame:
    """The earliest delivery of each text_id within one micro-batch."""
    others = [c for c in MESSAGE_COLUMNS if c not in ("text_id", "received_at")]
    first = F.min(F.struct("received_at", *others)).alias("m")
    return batch.groupBy("text_id").agg(first).select("text_id", "m.*").select(*MESSAGE_COLUMNS)


class SeenIds:
    """The text_ids of earlier micro-batches, in hash buckets.

    Each micro-batch adds a folder with a file per bucket; every `merge_every`
    batches, all ids so far are merged into a new folder, which replaces the
    ones before it. A batch that is run again replaces its own folder.

    Ids mostly grow with time, so a batch's ids lie in a narrow range in most
    buckets, and an old message delivered again widens only its own bucket's.
    A lookup reads all buckets from where most ranges start (files below that
    are skipped by their statistics), and only the wide buckets below it.
    """

    def __init__(self, path: str, buckets: int = 64, merge_every: int = 100):
        self.path, self.buckets, self.merge_every = path, buckets, merge_every

    def _bucketed(self, ids: DataFrame) -> DataFrame:
        return ids.select("text_id", F.pmod(F.xxhash64("text_id"), F.lit(self.buckets)).cast("int").alias("bucket"))

    def _write(self, ids: DataFrame, folder: str) -> None:
        (ids.repartition("bucket").sortWithinPartitions("bucket", "text_id")
            .write.mode("overwrite").partitionBy("bucket").parquet(posixpath.join(self.path, folder)))

    def _earlier(self, spark: SparkSession, batch_id: int) -> DataFrame | None:
        """All ids of the batches before this one."""
        done = lambda folder: storage.path_exists(spark, posixpath.join(self.path, folder, "_SUCCESS"))
        merged = next((i for i in range(batch_id - batch_id % self.merge_every, 0, -self.merge_every)
                       if done(f"until={i}")), 0)
        folders = [f"until={merged}"] if merged else []
        folders += [f"batch={i}" for i in range(merged, batch_id) if done(f"batch={i}")]
        found = None
        for folder in folders:
            part = spark.read.schema("text_id BIGINT, bucket INT").parquet(posixpath.join(self.path, folder))
            found = part if found is None else found.union(part)
        return found

    def among(self, ids: DataFrame, batch_id: int) -> DataFrame | None:
        """Ids of earlier batches that may be among `ids`; None if there are none."""
        earlier = self._earlier(ids.sparkSession, batch_id)
        if earlier is None:
            return None
        if batch_id % self.merge_every == 0:
            self._write(earlier, f"until={batch_id}")
            earlier = self._earlier(ids.sparkSession, batch_id)
        ranges = self._bucketed(ids).groupBy("bucket").agg(F.min("text_id").alias("low"), F.max("text_id").alias("high"))
        ranges = ranges.where("low is not null").collect()
        if not ranges:
            return None
        # Most ranges start above the widest gap between their starts.
        lows = sorted(r.low for r in ranges)
        usual = max(zip(lows[1:], lows), key=lambda pair: pair[0] - pair[1], default=lows)[0]
        wide = [r for r in ranges if r.low < usual]
        recent = earlier.where(F.col("text_id").between(usual, max(r.high for r in ranges)))
        if wide:
            old = earlier.where(F.col("bucket").isin([r.bucket for r in wide])
                                & (F.col("text_id") >= min(r.low for r in wide)) & (F.col("text_id") < usual))
            recent = recent.union(old)
        return recent.select("text_id")

    def add(self, ids: DataFrame, batch_id: int) -> None:
        """Remember a batch's new ids."""
        self._write(self._bucketed(ids), f"batch={batch_id}")


class ExactlyOnceWriter:
    """foreachBatch target that writes each new text_id once.

    The ids written are kept beside the output, for the batches that follow.
    """

    def __init__(self, output: str, transform, seen: SeenIds | None = None):
        self.output = output
        self.transform = transform
        self.seen = seen or SeenIds(output.rstrip("/") + "-seen")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            new = first_deliveries(batch)
            earlier = self.seen.among(batch, batch_id)
            if earlier is not None:
                new = new.join(earlier, "text_id", "left_anti")
            target = posixpath.join(self.output, f"batch={batch_id}")
            self.transform(new).write.mode("overwrite").parquet(target)
            self.seen.add(new.select("text_id"), batch_id)
        finally:
            batch.unpersist()


def run_to_completion(stream: DataFrame, writer: ExactlyOnceWriter, checkpoint: str) -> None:
    """Process everything available now, in as many micro-batches as the
    source allows, then stop."""
    q = (stream.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def _read_output(spark: SparkSession, output: str, columns) -> DataFrame:
    return spark.read.parquet(output).select(*columns)


# The transforms applied to each micro-batch's new messages.

def dedupe_transform(new: DataFrame) -> DataFrame:
    """The messages themselves."""
    return new


def scoring_transform(feature_model, classifier):
    """Scores messages with the saved models: label name, confidence, event time."""
    def transform(new: DataFrame) -> DataFrame:
        scored = models.score_text(new, feature_model, classifier)
        return scored.select("text_id", "received_at", channel_name().alias("channel"), "asin",
                             "sentiment", "confidence", event_time().alias("event_time"))
    return transform


def featurize_transform(vocabulary: DataFrame):
    """Cleaned text, token count and known-term count against a vocabulary
    (at most the vocabulary size, so it is broadcast), in one pass: tokens
    are exploded (a message without tokens keeps one row), flagged by the
    vocabulary and counted back per message."""
    vocab = vocabulary.select("term").distinct().withColumn("_known", F.lit(True))

    def transform(new: DataFrame) -> DataFrame:
        toks = new.select("text_id", clean_text("text").alias("cleanedText")).withColumn(
            "tokens", remove_stop_words(tokenize("cleanedText")))
        exploded = toks.select("text_id", "cleanedText", F.size("tokens").alias("n_tokens"),
                               F.explode_outer("tokens").alias("term"))
        flagged = exploded.join(F.broadcast(vocab), "term", "left")
        return flagged.groupBy("text_id", "cleanedText", "n_tokens").agg(
            F.count_if(F.col("_known").isNotNull()).cast("int").alias("n_known")).select(
            "text_id", "cleanedText", F.col("n_tokens").cast("int"), "n_known")
    return transform


def hourly_transform(new: DataFrame) -> DataFrame:
    """Keys of new messages and their partial counts per hour and channel."""
    late = (F.col("sent_at").isNotNull()
            & (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("sent_at"))
               > F.lit(LATE_AFTER_SECONDS * 1_000_000)))
    return new.select("text_id", hour_start(event_time()).alias("hour_start"),
                      channel_name().alias("channel"), late.alias("is_late"))


# Jobs of the form (spark, data_dir).

def _stream_paths(spark: SparkSession, data_dir: str, name: str, source: str | None = None):
    """Output and checkpoint folders of one stream job over one source."""
    import hashlib
    source = source or tables.table_path(data_dir, "incoming_texts")
    tag = hashlib.sha1(source.encode("utf-8")).hexdigest()[:10]
    base = storage.job_dir(spark, data_dir, "streams", f"{name}-{tag}")
    return posixpath.join(base, "output"), posixpath.join(base, "checkpoint")


def _run(spark, data_dir, name, transform, max_files_per_trigger=None, source=None):
    output, checkpoint = _stream_paths(spark, data_dir, name, source)
    source = source or tables.table_path(data_dir, "incoming_texts")
    stream = incoming_stream(spark, source, max_files_per_trigger)
    run_to_completion(stream, ExactlyOnceWriter(output, transform), checkpoint)
    return output


def stream_dedupe_texts(spark: SparkSession, data_dir: str, source: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Each incoming message once, as first delivered; resumable from its checkpoint."""
    out = _run(spark, data_dir, "dedupe", dedupe_transform, max_files_per_trigger, source)
    return _read_output(spark, out, MESSAGE_COLUMNS)


def predict_text_stream(spark: SparkSession, data_dir: str, source: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Label name and confidence for each distinct incoming message, written once."""
    from revlens.plans import training
    fmodel, best = training.load_models(spark, data_dir)
    out = _run(spark, data_dir, "predict", scoring_transform(fmodel, best),
               max_files_per_trigger, source)
    return _read_output(spark, out, ("text_id", "received_at", "channel", "asin",
                                     "sentiment", "confidence"))


def stream_featurize_texts(spark: SparkSession, data_dir: str, source: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Cleaned text, tokens and known vocabulary terms per distinct incoming message."""
    from revlens.plans import training
    vocab = training.load_vocabulary(spark, data_dir)
    out = _run(spark, data_dir, "featurize", featurize_transform(vocab),
               max_files_per_trigger, source)
    return _read_output(spark, out, ("text_id", "cleanedText", "n_tokens", "n_known"))


def stream_hourly_text_volume(spark: SparkSession, data_dir: str, source: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct messages and late arrivals per UTC hour of writing and channel."""
    out = _run(spark, data_dir, "hourly", hourly_transform, max_files_per_trigger, source)
    rows = spark.read.parquet(out)
    return rows.groupBy("hour_start", "channel").agg(
        F.count(F.lit(1)).alias("n_messages"), F.count_if("is_late").alias("n_late"))


def score_incoming_by_product(spark: SparkSession, data_dir: str, source: str | None = None) -> DataFrame:
    """Per product: distinct incoming texts and those called positive."""
    scored = predict_text_stream(spark, data_dir, source)
    return (scored.where(F.col("asin").isNotNull()).groupBy("asin").agg(
        F.count(F.lit(1)).alias("n_texts"),
        F.count_if(F.col("sentiment") == "Positive").alias("n_positive")))


def stream_sentiment_by_product_hour(spark: SparkSession, data_dir: str,
                                     source: str | None = None) -> DataFrame:
    """Per product and UTC hour of writing: texts, positives and the positive
    share, late rows counted in their own hour."""
    predict_text_stream(spark, data_dir, source)
    output, _ = _stream_paths(spark, data_dir, "predict", source)
    scored = spark.read.parquet(output)
    agg = (scored.where(F.col("asin").isNotNull())
                 .groupBy("asin", hour_start("event_time").alias("hour_start"))
                 .agg(F.count(F.lit(1)).alias("n_texts"),
                      F.count_if(F.col("sentiment") == "Positive").alias("n_positive")))
    return agg.withColumn("pct_positive", F.col("n_positive") * 100.0 / F.col("n_texts"))


# Expected-result SQL (DuckDB) for tests: the batch result the streams must equal.

_FIRST = ("WITH fd AS (SELECT * FROM incoming_texts QUALIFY row_number() OVER "
          "(PARTITION BY text_id ORDER BY received_at) = 1) ")

STREAM_DEDUPE_TEXTS_SQL = _FIRST + "SELECT text_id, sent_at, received_at, channel, asin, text FROM fd"

STREAM_HOURLY_TEXT_VOLUME_SQL = (
    _FIRST + "SELECT to_timestamp(floor(epoch(coalesce(sent_at, received_at)) / 3600) * 3600) AS hour_start, "
    "lower(trim(channel)) AS channel, count(*) AS n_messages, "
    "count(*) FILTER (WHERE sent_at IS NOT NULL AND epoch_us(received_at) - epoch_us(sent_at) > 3600000000) AS n_late "
    "FROM fd GROUP BY ALL")

STREAM_FEATURIZE_TEXTS_SQL = (
    _q.DOC_TERMS + ", fd AS (SELECT * FROM incoming_texts QUALIFY row_number() OVER "
    "(PARTITION BY text_id ORDER BY received_at) = 1), "
    "ft AS (SELECT text_id, " + _q.clean_sql("text") + " AS cleanedText FROM fd), "
    "tk AS (SELECT text_id, cleanedText, list_filter(string_split_regex(lower(cleanedText), '[\\t-\\r ]'), "
    "lambda w: NOT list_contains(" + _q.STOP_WORDS_LIST + ", lower(w))) AS toks FROM ft), "
    "vl AS (SELECT list(term) AS terms FROM v) "
    "SELECT text_id, cleanedText, CAST(len(toks) AS INTEGER) AS n_tokens, "
    "CAST(len(list_filter(toks, lambda t: list_contains(vl.terms, t))) AS INTEGER) AS n_known FROM tk, vl")
