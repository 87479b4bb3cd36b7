"""Parsing landed review CSV files that arrive as a table of physical lines
(file_name, line_no, line).

CSV rules: comma separator; a field that starts with a double quote is
quoted, holds doubled quotes as one quote, may span lines, and ends at the
next single quote, which must be followed by a comma or the end of the
record, else the record is malformed; a record ends at a line break outside
quotes. A trailing carriage return is dropped from each line. Lines equal to
the header and blank lines between records are skipped.

Where records start depends on quote state, which is known only by reading
a file from its start. At a line break that state is one of two: at a record
start, or inside a quoted field. So the work is split into fixed-size chunks
of lines that are scanned in parallel under both starting states; the true
start state of each chunk follows from window scans over the small chunk
table (a chunk either resets the state, keeps it or flips it); and lines are
then grouped into records by their start line. A quote that never closes makes
the rest of its file one malformed record; the last chunk's end state tells, and
only the first line of that record is kept as its text. So no task holds more
than one chunk or one closed record, however large a single file is. The scanning is small
Python run on executors; typing, validation and counts are native Spark.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from revlens.sources.tables import REVIEW_COLUMNS

# The scanner runs on executors: ship this module's code with the task
# instead of requiring the package to be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEADER = ",".join(REVIEW_COLUMNS)
INTEGER_TEXT = r"^-?[0-9]+$"
CHUNK_LINES = 10000

AT_RECORD_START = 0
IN_QUOTED_FIELD = 1

PARSED_SCHEMA = ("file_name STRING, line_no BIGINT, kind STRING, fields ARRAY<STRING>, "
                 "malformed BOOLEAN, n_lines INT, raw STRING")

_CHUNK_SCHEMA = "file_name STRING, chunk BIGINT, end0 INT, last0 BIGINT, end1 INT, last1 BIGINT"
_LINE_SCHEMA = "file_name STRING, line_no BIGINT, line STRING, kind STRING, start BIGINT, kept BOOLEAN"


def _strip_cr(text: str | None) -> str:
    text = text or ""
    return text[:-1] if text.endswith("\r") else text


def line_end_state(text: str, in_quote: bool) -> int:
    """Quote state at the end of a line, given the state at its start (a
    line that does not start inside a quoted field starts a record)."""
    pos, n = 0, len(text)
    state = "quoted" if in_quote else "field"
    while pos < n:
        if state == "quoted":
            q = text.find('"', pos)
            if q == -1:
                return IN_QUOTED_FIELD
            if q + 1 < n and text[q + 1] == '"':
                pos = q + 2
            else:
                pos, state = q + 1, "after"
        elif state == "field" and text[pos] == '"':
            pos, state = pos + 1, "quoted"
        else:
            c = text.find(",", pos)
            if c == -1:
                return AT_RECORD_START
            pos, state = c + 1, "field"
    return IN_QUOTED_FIELD if state == "quoted" else AT_RECORD_START


def scan_chunk(lines, start_state: int, header: str = HEADER):
    """Label consecutive (line_no, text) lines, starting in `start_state`.

    Returns ([(kind, record_start_line)], end_state); kind is 'header',
    'blank', 'record' (a record starts here) or 'cont' (continues a record;
    its start line is None when that record began before these lines).
    """
    state, current, out = start_state, None, []
    for line_no, text in lines:
        text = _strip_cr(text)
        if state == AT_RECORD_START:
            if text == header:
                out.append(("header", None))
                continue
            if text == "":
                out.append(("blank", None))
                continue
            current = line_no
            out.append(("record", line_no))
            state = line_end_state(text, False)
        else:
            out.append(("cont", current))
            state = line_end_state(text, True)
    return out, state


def split_record(text: str):
    """Fields of one record's text (its lines joined by line breaks) and
    whether it is malformed."""
    fields, pos, n, malformed = [], 0, len(text), False
    while True:
        cur = []
        if pos < n and text[pos] == '"':
            pos += 1
            while True:
                q = text.find('"', pos)
                if q == -1:
                    cur.append(text[pos:])
                    pos, malformed = n, True
                    break
                if q + 1 < n and text[q + 1] == '"':
                    cur.append(text[pos:q])
                    cur.append('"')
                    pos = q + 2
                    continue
                cur.append(text[pos:q])
                pos = q + 1
                break
            if pos < n and text[pos] != ",":
                malformed = True
                c = text.find(",", pos)
                c = n if c == -1 else c
                cur.append(text[pos:c])
                pos = c
        else:
            c = text.find(",", pos)
            c = n if c == -1 else c
            cur.append(text[pos:c])
            pos = c
        fields.append("".join(cur))
        if pos < n and text[pos] == ",":
            pos += 1
            continue
        return fields, malformed


def scan_records(lines, header: str = HEADER):
    """Sequential reading of one whole file's (line_no, text) lines: yields
    (line_no, kind, fields, malformed, n_lines, raw). The distributed
    scan_landed_lines gives the same rows."""
    labels, end = scan_chunk(lines, AT_RECORD_START, header)
    unclosed = labels[-1][1] if end == IN_QUOTED_FIELD else None
    records: dict[int, list[str]] = {}
    order = []
    for (line_no, text), (kind, start) in zip(lines, labels):
        if kind in ("header", "blank"):
            order.append((line_no, kind, _strip_cr(text)))
        else:
            if start not in records:
                records[start] = []
                order.append((start, "record", None))
            records[start].append(_strip_cr(text))
    for line_no, kind, raw in order:
        if kind == "record":
            raw = records[line_no][0] if line_no == unclosed else "\n".join(records[line_no])
            fields, bad = split_record(raw)
            yield line_no, kind, fields, bad, len(records[line_no]), raw
        else:
            yield line_no, kind, None, False, 1, raw


def _chunk_ends(pdf: pd.DataFrame) -> pd.DataFrame:
    """End state and last record start of a chunk, for both states it may start in."""
    pdf = pdf.sort_values("line_no")
    lines = list(zip(pdf["line_no"].tolist(), pdf["line"].tolist()))
    row = {"file_name": pdf["file_name"].iloc[0], "chunk": pdf["chunk"].iloc[0]}
    for state in (AT_RECORD_START, IN_QUOTED_FIELD):
        labels, row[f"end{state}"] = scan_chunk(lines, state)
        last = max((start for _, start in labels if start is not None), default=None)
        row[f"last{state}"] = pd.array([last], dtype="Int64")
    return pd.DataFrame(row)


def _label_lines(pdf: pd.DataFrame) -> pd.DataFrame:
    """Each line of a chunk with its kind and the line where its record starts."""
    pdf = pdf.sort_values("line_no")
    lines = list(zip(pdf["line_no"].tolist(), pdf["line"].tolist()))
    labels, _ = scan_chunk(lines, int(pdf["start_state"].iloc[0]))
    carried = pdf["carried_start"].iloc[0]
    starts = [line_no if kind in ("header", "blank") else carried if start is None else start
              for (line_no, _), (kind, start) in zip(lines, labels)]
    return pd.DataFrame({
        "file_name": pdf["file_name"].iloc[0],
        "line_no": pdf["line_no"].to_numpy(),
        "line": [_strip_cr(text) for _, text in lines],
        "kind": ["record" if kind == "cont" else kind for kind, _ in labels],
        "start": [int(start) for start in starts],
        "kept": [start != pdf["unclosed"].iloc[0] or line_no == start for (line_no, _), start in zip(lines, starts)],
    })


def _chunk_starts(chunks: DataFrame) -> DataFrame:
    """(file_name, chunk, start_state, carried_start): the true quote state
    at each chunk's first line, and the start line of a record that runs
    into the chunk from earlier ones; unclosed is the start line of the record that
is still open where the file ends."""
    w_in = Window.partitionBy("file_name").orderBy("chunk")
    w_before = w_in.rowsBetween(Window.unboundedPreceding, -1)
    resets = F.col("end0") == F.col("end1")
    flips = (F.col("end0") == IN_QUOTED_FIELD) & (F.col("end1") == AT_RECORD_START)
    c = chunks.withColumn("flips_through", F.sum(flips.cast("int")).over(
        w_in.rowsBetween(Window.unboundedPreceding, 0)))
    c = c.select(
        "*",
        F.last(F.when(resets, F.col("end0")), ignorenulls=True).over(w_before).alias("reset_to"),
        F.last(F.when(resets, F.col("flips_through")), ignorenulls=True).over(w_before).alias("flips_at_reset"),
        F.coalesce(F.sum(flips.cast("int")).over(w_before), F.lit(0)).alias("flips_before"))
    c = c.withColumn("start_state", F.pmod(
        F.coalesce("reset_to", F.lit(AT_RECORD_START)) + F.col("flips_before")
        - F.coalesce("flips_at_reset", F.lit(0)), F.lit(2)))
    last_start = F.when(F.col("start_state") == AT_RECORD_START, F.col("last0")).otherwise(F.col("last1"))
    c = c.withColumn("carried_start", F.last(last_start, ignorenulls=True).over(w_before))
    whole_file = Window.partitionBy("file_name")
    end = F.when(F.col("start_state") == AT_RECORD_START, F.col("end0")).otherwise(F.col("end1"))
    unclosed = F.when(F.max_by(end, "chunk").over(whole_file) == IN_QUOTED_FIELD, F.max(last_start).over(whole_file))
    return c.select("file_name", "chunk", "start_state", "carried_start", unclosed.alias("unclosed"))


_SPLIT_TYPE = StructType([StructField("fields", ArrayType(StringType())),
                          StructField("malformed", BooleanType())])


@F.pandas_udf(_SPLIT_TYPE)
def _split_records(texts: pd.Series) -> pd.DataFrame:
    parsed = [(None, False) if t is None else split_record(t) for t in texts]
    return pd.DataFrame({"fields": [f for f, _ in parsed], "malformed": [m for _, m in parsed]})


def scan_landed_lines(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """One row per record, header line or blank line of each file:
    file_name, line_no (a record's first line), kind, fields, malformed,
    n_lines and raw text.

    Lines are scanned twice: first for the state at each chunk's end, then, with
    the true state at its start, for the records."""
    chunked = lines.select("file_name", "line_no", "line",
                           F.floor((F.col("line_no") - 1) / chunk_lines).cast("long").alias("chunk"))
    chunks = chunked.groupBy("file_name", "chunk").applyInPandas(_chunk_ends, _CHUNK_SCHEMA)
    labelled = (chunked.join(_chunk_starts(chunks), ["file_name", "chunk"])
                       .groupBy("file_name", "chunk").applyInPandas(_label_lines, _LINE_SCHEMA))
    parts = labelled.groupBy("file_name", "start", "kind").agg(
        F.sort_array(F.collect_list(F.when(F.col("kept"), F.struct("line_no", "line")))).alias("parts"),
        F.count(F.lit(1)).cast("int").alias("n_lines"))
    whole = parts.select(
        "file_name", F.col("start").alias("line_no"), "kind", "n_lines",
        F.array_join(F.transform("parts", lambda p: p["line"]), "\n").alias("raw"))
    split = _split_records(F.when(F.col("kind") == "record", F.col("raw")))
    return whole.withColumn("p", split).select(
        "file_name", "line_no", "kind", "p.fields", "p.malformed", "n_lines", "raw")


def _field(i: int) -> Column:
    v = F.try_element_at("fields", F.lit(i + 1))
    return F.when(v != "", v)


def _int_ok(c: Column, cast: str) -> Column:
    return c.isNull() | (c.rlike(INTEGER_TEXT) & c.try_cast(cast).isNotNull())


def classify_records(scanned: DataFrame) -> DataFrame:
    """Records with their typed review columns and a quarantine reason
    (null when the record loads). A record with several faults gets the first
    of: bad_field_count, bad_rating, bad_epoch."""
    return _with_reason(scanned.where(F.col("kind") == "record"))


def _with_reason(scanned: DataFrame) -> DataFrame:
    named = scanned.select("file_name", "line_no", "raw", "malformed", "kind", "n_lines",
                           F.size("fields").alias("n_fields"),
                           *[_field(i).alias(c) for i, c in enumerate(REVIEW_COLUMNS)])
    reason = (F.when(F.col("malformed") | (F.col("n_fields") != len(REVIEW_COLUMNS)), "bad_field_count")
               .when(~_int_ok(F.col("overall"), "int"), "bad_rating")
               .when(~_int_ok(F.col("unixReviewTime"), "bigint"), "bad_epoch"))
    return named.withColumn("reason", reason)


def loaded_records(classified: DataFrame) -> DataFrame:
    """Well-formed records in the review layout (without review_id)."""
    ok = classified.where(F.col("reason").isNull())
    cols = [F.col(c).cast("int").alias(c) if c == "overall"
            else F.col(c).cast("bigint").alias(c) if c == "unixReviewTime"
            else F.col(c) for c in REVIEW_COLUMNS]
    return ok.select("file_name", "line_no", *cols)


def quarantined_records(classified: DataFrame) -> DataFrame:
    """Records that do not load, with file, start line, reason and text."""
    return classified.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", F.col("raw").alias("record"))


def reject_counts(scanned: DataFrame) -> DataFrame:
    """Per file: physical lines, loaded records, quarantined records by reason,
    skipped headers and blank lines."""
    kind, reason = F.col("kind"), F.col("reason")
    rejected = [F.count_if((kind == "record") & (reason == r)).alias(r)
                for r in ("bad_field_count", "bad_rating", "bad_epoch")]
    return _with_reason(scanned).groupBy("file_name").agg(
        F.sum("n_lines").cast("long").alias("lines"),
        F.count_if((kind == "record") & reason.isNull()).alias("records_ok"), *rejected,
        F.count_if(kind == "header").alias("headers_skipped"),
        F.count_if(kind == "blank").alias("blank_lines"))
