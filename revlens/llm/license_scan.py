"""Find license texts in documents by diagonal voting.

Every run of k words of a document is joined to the places where license
templates have the same run. Matches of one copy lie on one diagonal (place in
the document minus place in the template), and an edited copy's matches lie on
neighbouring ones. Diagonals with votes are merged into spans, which count if
they cover enough of the template.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.frames import documents, schema_with, texts_of
from revlens.llm.words import WORD_BYTES, hash_runs, hash_words, slices

RUN_WORDS = 3
#: Phrases that count wherever their words stand consecutively.
PHRASES = {"mit": "under the mit license", "apache-2": "apache license version 2",
           "cc-by-nc": "cc by nc"}
#: Notices that may be edited: most of their word runs have to be there.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "gpl-3": "This work is licensed under the GNU General Public License, version 3",
    "apache-2": "Licensed under the Apache License, Version 2.0",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted",
}
LEAST_COVER = 0.6
BAND = 3


def template_runs(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str],
                  k: int = RUN_WORDS) -> DataFrame:
    """Word runs of all templates: hash, template, label, exact, place and number of runs."""
    rows = []
    for exact, texts in ((True, phrases), (False, notices)):
        for label, text in texts.items():
            runs = hash_runs(hash_words([text.encode()], WORD_BYTES).hashes, k).view(np.int64)
            if not len(runs):
                raise ValueError(f"template {text!r} has fewer than {k} words")
            template = len(rows)
            rows += [(int(h), template, label, exact, i, len(runs)) for i, h in enumerate(runs)]
    return spark.createDataFrame(
        rows, "run long, template int, label string, exact boolean, t_pos int, t_runs int")


def word_runs(docs: DataFrame, k: int = RUN_WORDS) -> DataFrame:
    """Each run of k words of each document: key, pos (of its first word) and hash."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for start, texts in slices(texts_of(batch)):
                words = hash_words(texts, WORD_BYTES)
                runs = hash_runs(words.hashes, k)
                doc = np.repeat(np.arange(len(texts)), np.diff(words.first))
                at = np.flatnonzero(doc[:len(runs)] == doc[k - 1:])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys[start + doc[at]]), pa.array(at - words.first[doc[at]]),
                     pa.array(runs[at].view(np.int64))], ["key", "pos", "run"])

    return docs.select("key", "text").mapInArrow(hashed, "key long, pos long, run long")


def count_words(docs: DataFrame, column: str = "n_words") -> DataFrame:
    """Replace the last column, `text`, by its number of words."""
    kept = docs.columns[:-1]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.diff(hash_words(texts, WORD_BYTES).first) for _, texts in slices(texts_of(batch))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))],
                [*kept, column])

    return docs.mapInArrow(counted, schema_with(docs, f"{column} long"))


def find_spans(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
               k: int = RUN_WORDS, least_cover: float = LEAST_COVER, band: int = BAND) -> DataFrame:
    """Spans of license texts: key, label, exact, first_word, last_word, cover.

    docs has a long `key`, with equal texts for equal keys, and a `text`.
    cover is the share of the template's word runs in the span; exact phrases
    need all of them on one diagonal.
    """
    templates = template_runs(docs.sparkSession, phrases, notices, k)
    hits = (word_runs(docs, k).join(F.broadcast(templates), "run").dropDuplicates(["key", "pos", "template", "t_pos"])
            .withColumn("diagonal", F.col("pos") - F.col("t_pos")))
    diagonals = (hits.groupBy("key", "template", "label", "exact", "t_runs", "diagonal")
                     .agg(F.collect_set("t_pos").alias("places"), F.min("pos").alias("first_word"),
                          (F.max("pos") + k - 1).alias("last_word")))
    by_place = Window.partitionBy("key", "template").orderBy("diagonal")
    breaks = (F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -10 ** 9).over(by_place) > band)).cast("int")
    merged = (diagonals.withColumn("_new", breaks).withColumn("span", F.sum("_new").over(by_place))
              .groupBy("key", "template", "label", "exact", "t_runs", "span")
              .agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
                   F.min("first_word").alias("first_word"), F.max("last_word").alias("last_word")))
    cover = F.size("places") / F.col("t_runs")
    return (merged.withColumn("cover", cover)
                  .where(F.when(F.col("exact"), F.col("cover") == 1).otherwise(F.col("cover") >= least_cover))
                  .select("key", "label", "exact", "first_word", "last_word", "cover"))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licenses named in each document, one row per input row.

    Words are runs of ASCII letters and digits and of any characters beyond
    ASCII, without regard to the case of A-Z; a null text counts as empty.
    Returns doc_id, n_words, n_base (places of the exact phrases), first_word
    and last_word (their smallest and largest start, null without any),
    base_labels and labels (of the phrases; of phrases and edited notices),
    score (the best cover of any template).
    """
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    spans = find_spans(keyed)
    joined = lambda values: F.array_join(F.sort_array(F.collect_set(values)), ",")
    exact = F.col("exact")
    found = spans.groupBy("key").agg(
        F.count_if(exact).alias("n_base"), F.min(F.when(exact, F.col("first_word"))).alias("first_word"),
        F.max(F.when(exact, F.col("first_word"))).alias("last_word"),
        joined(F.when(exact, F.col("label"))).alias("base_labels"), joined("label").alias("labels"),
        F.max("cover").alias("score"))
    none = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return (count_words(keyed).join(found, "key", "left").fillna(none)
            .select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document names."""
    return scan_licenses(documents(spark, data_dir))
