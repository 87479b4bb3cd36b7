import time
from string import ascii_letters

import pytest
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import functions as F

from revlens.functions import text

CLEANING_CASES = [
    (None, "", [""]),
    ("10/10 !!!", "", [""]),
    ("<b>Great</b> read!", "great read", ["great", "read"]),
    ("end.<br/>Next", "endnext", ["endnext"]),
    ("a < b and c > d", "a  d", ["a", "", "d"]),
    ("Don't re-read", "dont reread", ["dont", "reread"]),
    ("café &amp; tea", "caf amp tea", ["caf", "amp", "tea"]),
    ("5 of 5 stars", "of  stars", ["of", "", "stars"]),
    ("\n Hi\t", "hi", ["hi"]),
    ("\xa0a\xa0b", "a\xa0b", ["a\xa0b"]),
    ("　UPPER case ", "upper case", ["upper", "case"]),
    ("x\x1cy", "x\x1cy", ["x\x1cy"]),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(CLEANING_CASES)], "i int, t string")
    c = text.clean_text("t")
    rows = df.select("i", c.alias("c"), text.tokenize(c).alias("w")).orderBy("i").collect()
    return rows


def test_cleaning_matches_expected(cleaned):
    for row, (_, want_clean, _) in zip(cleaned, CLEANING_CASES):
        assert row.c == want_clean


def test_tokens_match_expected(cleaned):
    for row, (_, _, want_tokens) in zip(cleaned, CLEANING_CASES):
        assert row.w == want_tokens


def test_cleaning_is_idempotent(spark, cleaned):
    df = spark.createDataFrame([(r.c,) for r in cleaned], "c string")
    again = df.select(text.clean_text("c").alias("c2"), "c").collect()
    assert all(r.c == r.c2 for r in again)


def test_cleaning_matches_python(spark):
    import re
    ws = "".join(text.WHITESPACE_CHARS)
    samples = ["  Tabs\tand\nnew lines ", "Émile's <i>café</i> 100%", "  lead", "ÀÉÎ ok", ""]

    def py_clean(s):
        s = re.sub(r"<[^>]+>", "", s or "")
        s = re.sub(r"[^a-zA-Z\s]", "", s)
        return s.lower().strip()

    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r.c for r in df.select(text.clean_text("s").alias("c")).collect()]
    assert got == [py_clean(s) for s in samples]
    assert len(ws) == 29 and all(c.isspace() for c in ws)


def test_stop_words_are_sparks_default_list():
    assert list(text.ENGLISH_STOP_WORDS) == StopWordsRemover.loadDefaultStopWords("english")
    assert len(text.ENGLISH_STOP_WORDS) == 181


def test_stop_word_removal_keeps_order_repeats_and_empty(spark):
    df = spark.createDataFrame([(["the", "Book", "", "not", "book", "dont", "NOR"],)], "w array<string>")
    got = df.select(text.remove_stop_words("w").alias("f")).first().f
    assert got == ["Book", "", "book", "dont"]


def test_snippet_and_label_name(spark):
    df = spark.createDataFrame([("short", 0), ("x" * 150, 1)], "t string, y int")
    rows = df.select(text.snippet("t").alias("s"), text.label_name(F.col("y")).alias("n")).collect()
    assert rows[0].s == "short..." and rows[0].n == "Negative"
    assert rows[1].s == "x" * 100 + "..." and rows[1].n == "Positive"


def test_other_characters_are_found_among_all_and_fast(spark):
    every = "".join(map(chr, [*range(1, 0xD800), *range(0xE000, 0x110000)]))
    kept = spark.createDataFrame([(every,)], "t string").select(text.letters_and_space_only("t")).first()[0]
    assert set(kept) == set(ascii_letters + text.WHITESPACE_CHARS) and len(kept) == 81
    long = spark.range(0, 4000, 1, 1).select(F.repeat(F.concat(F.lit("plain words "), F.col("id").cast("string")), 500).alias("t"))

    def seconds(cleaned):
        taken = []
        for _ in range(3):
            start = time.perf_counter()
            long.select(cleaned.alias("t")).write.format("noop").mode("overwrite").save()
            taken.append(time.perf_counter() - start)
        return min(taken)

    assert seconds(text.letters_and_space_only("t")) < 4 * seconds(F.regexp_replace("t", "[^a-z ]+", ""))
