"""Ranked search against scores computed one by one."""

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from revlens.llm import lexical_search
from revlens.llm.lexical_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, queries, most):
    """(query id, rank, doc_id, score) by scoring every document."""
    counts = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    total, words = len(counts), sum(sum(c.values()) for _, c in counts)
    held = Counter(term for _, c in counts for term in c)
    out = []
    for query_id, text in dict.fromkeys(queries):
        scores = []
        for doc_id, c in counts:
            m = 50 + 50 * sum(c.values()) * total // words
            score = sum(math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in set(terms_of(text)) if c[t])
            if score > 0:
                scores.append((-score, doc_id is None, doc_id))
        scores.sort(key=lambda s: (s[0], s[1], s[2] or 0))
        out += [(query_id, i + 1, s[2], -s[0]) for i, s in enumerate(scores[:most])]
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with common and rare words, many copies, nulls, blanks and a long text."""
    pick = random.Random(3)
    words = ["".join(pick.choices("abcdeñß7", k=pick.randint(1, 5))) for _ in range(300)]
    weights = [1 / (i + 1) for i in range(300)]
    docs = [(i, " ".join(pick.choices(words, weights, k=pick.randint(1, 60)))) for i in range(900)]
    docs += [(2000 + i, docs[5][1].upper()) for i in range(150)]
    docs += [(5000, None), (5001, ""), (5002, " -- \n"), (5003, " ".join(pick.choices(words, k=20000))),
             (None, docs[7][1]), docs[9], docs[9]]
    queries = [(i, " ".join(pick.choices(words, k=pick.randint(1, 25)))) for i in range(30)]
    queries += [(40, docs[5][1]), (41, None), (42, "?"), (43, "nowhere"), (None, words[0]), queries[3]]
    return docs, queries


@pytest.mark.parametrize("shard_rows, leaf, per_pass", [(8192, 32, 1000), (100, 1, 7)])
def test_search_finds_the_best_documents(spark, rows, monkeypatch, shard_rows, leaf, per_pass):
    for name, value in (("SHARD_ROWS", shard_rows), ("LEAF", leaf), ("QUERIES", per_pass)):
        monkeypatch.setattr(lexical_search, name, value)
    docs, queries = rows
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3).withColumn("rank", F.lit("clash"))
    found = search(table, spark.createDataFrame(queries, "item long, text string"), "item", most=20)
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, plain(docs, queries, 20)))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    one = spark.createDataFrame([(1, "a word")], "doc_id long, text string")
    assert search(none, one, "doc_id").count() == 0
    assert search(one, none, "doc_id").count() == 0
