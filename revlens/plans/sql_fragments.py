"""Shared pieces of the expected-result SQL (DuckDB dialect) that tests compare
the jobs with. Each fragment is a named CTE over the raw tables; the
expected-result queries are the *_SQL constants of the job modules."""

from __future__ import annotations

from revlens.functions.text import ENGLISH_STOP_WORDS, WHITESPACE_CLASS

STOP_WORDS_LIST = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"


def clean_sql(x: str) -> str:
    """The review cleaning of `clean_text` as a DuckDB expression."""
    ws = WHITESPACE_CLASS
    return ("regexp_replace(lower(regexp_replace(regexp_replace(coalesce(" + x + ", ''), "
            "'<[^>]+>', '', 'g'), '[^a-zA-Z" + ws + "]', '', 'g')), "
            "'^[" + ws + "]+|[" + ws + "]+$', '', 'g')")


def epoch_date_sql(x: str) -> str:
    """UTC date of epoch seconds as a DuckDB expression."""
    return f"(DATE '1970-01-01' + CAST(floor({x} / 86400) AS INTEGER))"


DISTINCT_REVIEWS = "r AS (SELECT DISTINCT ON (review_id) * FROM reviews)"

USABLE = ("u AS (SELECT * FROM r WHERE overall IS NOT NULL AND reviewText IS NOT NULL "
          "AND reviewText <> '' AND summary IS NOT NULL AND summary <> '' "
          "AND (overall <= 2 OR overall >= 4))")

LABELLED = ("l AS (SELECT *, CAST(CASE WHEN overall <= 2 THEN 0 ELSE 1 END AS INTEGER) AS sentiment_label, "
            "CASE WHEN overall <= 2 THEN 'Negative' ELSE 'Positive' END AS sentiment_text FROM u)")

DOCS = ("d AS (SELECT review_id, sentiment_label, cleanedText FROM (SELECT *, "
        + clean_sql("summary || ' ' || reviewText") + " AS cleanedText FROM l) WHERE cleanedText <> '')")

TOKENS = ("t AS (SELECT review_id, sentiment_label, string_split_regex(lower(cleanedText), '[\\t-\\r ]') AS words FROM d)")

FILTERED = ("f AS (SELECT review_id, sentiment_label, list_filter(words, lambda w: NOT list_contains("
            + STOP_WORDS_LIST + ", lower(w))) AS fw FROM t)")

PER_DOC = ("pd AS (SELECT review_id, term, count(*) AS c FROM "
           "(SELECT review_id, unnest(fw) AS term FROM f) GROUP BY review_id, term)")

VOCAB = ("v AS (SELECT CAST(row_number() OVER (ORDER BY term_count DESC, term) - 1 AS INTEGER) AS term_index, "
         "term, term_count, doc_freq FROM (SELECT term, CAST(sum(c) AS BIGINT) AS term_count, "
         "CAST(count(*) AS BIGINT) AS doc_freq FROM pd GROUP BY term HAVING count(*) >= 2 "
         "ORDER BY term_count DESC, term LIMIT 10000))")

N_DOCS = "nd AS (SELECT count(*) AS n FROM d)"

IDF = "w AS (SELECT term_index, term, ln((nd.n + 1.0) / (doc_freq + 1.0)) AS idf FROM v, nd)"

TRAIN = "(substr(md5('42:' || CAST(review_id AS VARCHAR)), 1, 8) < 'cccccccd')"

DOC_TEXT = "WITH " + ", ".join([DISTINCT_REVIEWS, USABLE, LABELLED, DOCS]) + " "
DOC_TERMS = "WITH " + ", ".join([DISTINCT_REVIEWS, USABLE, LABELLED, DOCS, TOKENS, FILTERED, PER_DOC, VOCAB, N_DOCS, IDF]) + " "

SCORES = "s AS (SELECT DISTINCT ON (model, review_id) * FROM model_scores)"

AUC = ("a AS (SELECT model, CAST(sum(pos) AS BIGINT) AS n_positive, CAST(sum(neg) AS BIGINT) AS n_negative, "
       "CASE WHEN sum(pos) = 0 OR sum(neg) = 0 THEN NULL "
       "ELSE sum(pos * (neg_below + neg / 2.0)) / (CAST(sum(pos) AS DOUBLE) * sum(neg)) END AS auc "
       "FROM (SELECT model, score, pos, neg, coalesce(sum(neg) OVER (PARTITION BY model ORDER BY score "
       "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS neg_below FROM "
       "(SELECT model, rawPrediction[2] AS score, count(*) FILTER (WHERE sentiment_label = 1) AS pos, "
       "count(*) FILTER (WHERE sentiment_label = 0) AS neg FROM s GROUP BY model, rawPrediction[2])) "
       "GROUP BY model)")

BEST = ("b AS (SELECT CASE WHEN (SELECT count(*) FROM a WHERE auc IS NULL) > 0 THEN 'logistic_regression' "
        "ELSE (SELECT model FROM a ORDER BY auc DESC, (model = 'logistic_regression') DESC, model DESC LIMIT 1) "
        "END AS best_model)")

BEST_ROWS = "br AS (SELECT s.* FROM s JOIN b ON s.model = b.best_model)"

REVIEW_FIELDS = "rv AS (SELECT DISTINCT ON (review_id) review_id, asin, overall, summary, reviewText FROM reviews)"

COUNTS = ("c AS (SELECT model, count(*) AS n, "
          "count(*) FILTER (WHERE sentiment_label = 0) AS support0, count(*) FILTER (WHERE sentiment_label = 1) AS support1, "
          "count(*) FILTER (WHERE prediction = 0) AS pred0, count(*) FILTER (WHERE prediction = 1) AS pred1, "
          "count(*) FILTER (WHERE sentiment_label = 0 AND prediction = 0) AS tp0, "
          "count(*) FILTER (WHERE sentiment_label = 1 AND prediction = 1) AS tp1 FROM s GROUP BY model)")

PER_CLASS = ("m AS (SELECT *, "
             "CASE WHEN pred0 = 0 THEN 0.0 ELSE tp0 / pred0 END AS p0, CASE WHEN support0 = 0 THEN 0.0 ELSE tp0 / support0 END AS r0, "
             "CASE WHEN pred1 = 0 THEN 0.0 ELSE tp1 / pred1 END AS p1, CASE WHEN support1 = 0 THEN 0.0 ELSE tp1 / support1 END AS r1, "
             "support0 / n AS w0, support1 / n AS w1 FROM c), "
             "mf AS (SELECT *, CASE WHEN p0 + r0 = 0 THEN 0.0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0, "
             "CASE WHEN p1 + r1 = 0 THEN 0.0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1 FROM m)")

SCORE_METRICS = "WITH " + ", ".join([SCORES, COUNTS, PER_CLASS]) + " "
SCORE_BEST = "WITH " + ", ".join([SCORES, AUC, BEST, BEST_ROWS, REVIEW_FIELDS]) + " "
