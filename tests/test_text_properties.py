"""Property checks of the cleaning expression against Python's own regular
expressions and str.strip, on generated text."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from revlens.functions import text

ALPHABET = ("aZq <>/&;!?'\"0123456789é漢😀-" + text.WHITESPACE_CHARS + "\x00\x7f​﻿")


def python_clean(s):
    s = re.sub(r"<[^>]+>", "", s or "")
    s = re.sub(r"[^a-zA-Z\s]", "", s)
    return s.lower().strip()


def python_tokens(s):
    out = re.split(r"[ \t\n\x0b\f\r]", s.lower())
    while len(out) > 1 and out[-1] == "":
        out.pop()
    return out


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=40)), min_size=1, max_size=150))
def test_cleaning_and_tokens_match_python(spark, samples):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(samples)], "i int, s string")
    c = text.clean_text("s")
    rows = df.select("i", c.alias("c"), text.clean_text(c).alias("cc"),
                     text.tokenize(c).alias("w")).orderBy("i").collect()
    for r, s in zip(rows, samples):
        want = python_clean(s)
        assert r.c == want
        assert r.cc == want
        assert r.w == python_tokens(want)
