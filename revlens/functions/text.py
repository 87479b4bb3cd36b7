"""Text cleaning, tokenising and stop-word expressions.

All of them are native Spark expressions, so they run inside whole-stage
code generation with no Python worker.
"""

from __future__ import annotations

from string import ascii_letters

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 white-space characters that Python's str.strip() and re's \s treat as
# white space, written as a Java regex character-class body:
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CLASS = (
    r"\t-\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}"
    r"\x{202f}\x{205f}\x{3000}"
)

# The same 29 characters as a plain string, for trimming.
WHITESPACE_CHARS = "".join(
    [chr(c) for c in range(0x09, 0x0E)] + [chr(c) for c in range(0x1C, 0x21)]
    + ["\x85", "\xa0", "\u1680"] + [chr(c) for c in range(0x2000, 0x200B)]
    + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"])

# One or more characters that are neither ASCII letters nor white space. Java looks up single
# characters below 256 in a table, but tries ranges one after the other. So the
# first class names each character, and only what it lets through meets the second.
_LISTED = "".join(rf"\x{ord(c):02x}" for c in ascii_letters + WHITESPACE_CHARS if ord(c) < 256)
OTHER_CHARACTERS = f"[[^{_LISTED}]&&[^{WHITESPACE_CLASS}]]+"

# A markup tag: '<', one or more characters other than '>', then '>'.
TAG_PATTERN = r"<[^>]+>"

# Token separators: the six characters of Java's \s (space, tab, newline,
# vertical tab, form feed, carriage return). Other white space stays inside
# tokens.
TOKEN_SEPARATOR = r"[\t\n\x0B\f\r ]"

# Spark's default English stop-word list (StopWordsRemover, "english"), 181
# words in the list's own order.
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your",
    "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she",
    "her", "hers", "herself", "it", "its", "itself", "they", "them", "their",
    "theirs", "themselves", "what", "which", "who", "whom", "this", "that",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being",
    "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of",
    "at", "by", "for", "with", "about", "against", "between", "into",
    "through", "during", "before", "after", "above", "below", "to", "from",
    "up", "down", "in", "out", "on", "off", "over", "under", "again",
    "further", "then", "once", "here", "there", "when", "where", "why", "how",
    "all", "any", "both", "each", "few", "more", "most", "other", "some",
    "such", "no", "nor", "not", "only", "own", "same", "so", "than", "too",
    "very", "s", "t", "can", "will", "just", "don", "should", "now", "i'll",
    "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd", "he'd",
    "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's",
    "we're", "they're", "i've", "we've", "you've", "they've", "isn't",
    "aren't", "wasn't", "weren't", "haven't", "hasn't", "hadn't", "don't",
    "doesn't", "didn't", "won't", "wouldn't", "shan't", "shouldn't",
    "mustn't", "can't", "couldn't", "cannot", "could", "here's", "how's",
    "let's", "ought", "that's", "there's", "what's", "when's", "where's",
    "who's", "why's", "would",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_to_empty(c: Column | str) -> Column:
    """Null text becomes the empty string."""
    return F.coalesce(_col(c), F.lit(""))


def strip_tags(c: Column | str) -> Column:
    """Delete every markup tag; no space is inserted and entities stay."""
    return F.regexp_replace(_col(c), TAG_PATTERN, "")


def letters_and_space_only(c: Column | str) -> Column:
    """Delete every character that is not an ASCII letter or white space."""
    return F.regexp_replace(_col(c), OTHER_CHARACTERS, "")


def strip_whitespace(c: Column | str) -> Column:
    """Remove white space (the 29 characters) at both ends only; inner runs
    stay. A character-set trim, much cheaper than an anchored regex."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def clean_text(c: Column | str) -> Column:
    """Review cleaning: null to empty, strip tags, keep letters and white
    space, lowercase, strip. Never null, and idempotent."""
    return strip_whitespace(F.lower(letters_and_space_only(strip_tags(null_to_empty(c)))))


def tokenize(c: Column | str) -> Column:
    """Lowercase and split at each single separator; adjacent separators give
    empty tokens, which are kept."""
    return F.split(F.lower(_col(c)), TOKEN_SEPARATOR)


def remove_stop_words(c: Column | str, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Drop tokens equal, ignoring case, to a stop word; order and repeats of
    the other tokens stay."""
    words = [w.lower() for w in stop_words]
    return F.filter(_col(c), lambda t: ~F.lower(t).isin(words))


def snippet(c: Column | str, n: int = 100) -> Column:
    """The first n characters followed by '...', even for shorter text."""
    return F.concat(F.substring(_col(c), 1, n), F.lit("..."))


def label_name(c: Column | str) -> Column:
    """0 is 'Negative', 1 is 'Positive' (for labels and 0.0/1.0 predictions)."""
    c = _col(c)
    return F.when(c == 1, F.lit("Positive")).when(c == 0, F.lit("Negative"))
