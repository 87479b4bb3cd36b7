"""Pack tokenised documents into sequences of a fixed length, by vector best fit.

A sequence has three capacities: tokens, documents, and attention cost (the sum
of squared piece lengths). Only a piece's length decides where it fits, so the
packing is planned on the number of pieces of each length, a table that never
has more rows than a sequence has tokens. The plan then says which ranks among
the pieces go to which sequences, and Spark places all pieces by it.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.frames import documents, ranked, written

SEQUENCE_TOKENS = 2048
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Has an id of its own, also where it stands in a text.
#: White space as Unicode has it, which leaves out four control characters.
LONG_SPACE = re.compile(r"[^\S\x1C-\x1F]{1000,}")
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


class Capacity(NamedTuple):
    """What one sequence can hold at most, and how much each measure weighs in the choice."""

    tokens: int = SEQUENCE_TOKENS
    documents: int = SEQUENCE_TOKENS
    attention: int = SEQUENCE_TOKENS ** 2
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


class Plan(NamedTuple):
    """Where pieces go, by their rank from longest to shortest.

    Entry i holds the ranks from first[i] to first[i + 1]: each sequence from
    sequence[i] on takes per[i] of them in a row, from position offset[i].
    """

    first: np.ndarray
    per: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int


def plan_packing(counts: dict[int, int], capacity: Capacity = Capacity(),
                 rule: str = "norm") -> Plan:
    """Plan sequences for counts[length] pieces of each length, longest first.

    Sequences with the same contents are one entry with a multiplicity. Of
    those with room in every capacity, a piece goes to the one with the smallest
    weighted norm of what is left ("norm"), or with the largest weighted dot
    product of what is left and what the piece needs ("dot").
    """
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights)
    left = np.zeros((0, 3))                       # open sequences: what is left,
    where = np.zeros((0, 2), np.int64)            # first id and how many alike
    entries, rank, opened = [], 0, 0
    for length in sorted(counts, reverse=True):
        need = np.array([length, 1, length * length], float)
        if (need > limits).any():
            raise ValueError(f"a piece of {length} tokens exceeds a sequence's capacity")
        todo = counts[length]
        while todo:
            fits = np.flatnonzero((left >= need).all(1))
            if len(fits):
                rest = left[fits] / limits
                score = ((weights * (rest - need / limits) ** 2).sum(1) if rule == "norm"
                         else -(weights * rest * need / limits).sum(1))
                i = fits[np.argmin(score)]
                room, (start, alike) = left[i], where[i]
                left, where = np.delete(left, i, 0), np.delete(where, i, 0)
            else:
                most = int((limits // need).min())
                room, start, alike = limits, opened, max(1, todo // most)
                opened += alike
            used = min(alike, todo)
            per = min(int((room // need).min()), todo // used)
            entries.append((rank, per, start, capacity.tokens - int(room[0])))
            rank, todo = rank + per * used, todo - per * used
            parts = [(room - per * need, start, used), (room, start + used, alike - used)]
            parts = [p for p in parts if p[2] and (p[0] >= 1).all()]
            left = np.concatenate([left, *[p[0][None] for p in parts]])
            where = np.concatenate([where, *[np.array([p[1:]], np.int64) for p in parts]])
    table = np.array(entries, np.int64).reshape(-1, 4)
    return Plan(table[:, 0], table[:, 1], table[:, 2], table[:, 3], opened)


def _encode(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """A text's token ids.

    A long run of white space is one word, but for its last character if more
    text follows. It is encoded by itself, since the pattern that splits words
    fails on a million characters of it.
    """
    ids, done = [], 0
    for run in LONG_SPACE.finditer(text):
        ends = run.end() == len(text) or text.startswith(tuple(SPECIAL_TOKENS), run.end())
        end = run.end() if ends else run.end() - 1
        ids += encoding.encode(text[done:run.start()], allowed_special="all")
        ids += encoding._encode_single_piece(text[run.start():end])
        done = end
    return ids + encoding.encode(text[done:], allowed_special="all")


def cut_into_pieces(docs: DataFrame, ranks_file: bytes, end_id: int = 0,
                    most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token pieces of each document: doc_id, piece, start, length, ids_crc32.

    A document is its text's token ids and end_id. One of more than `most` ids
    is cut into pieces of that length, of which the first may be shorter.
    A special token's name in a text is that token. A null text counts as empty.
    """

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in ranks_file.splitlines() if line)}
        encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                     special_tokens=SPECIAL_TOKENS)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*_encode(encoding, text.as_py() or ""), end_id], "<u4")
                cuts = [0, *range(len(ids) % most or most, len(ids) + 1, most)]
                rows += [(doc_id, i, a, b - a, crc32(ids[a:b].tobytes()))
                         for i, (a, b) in enumerate(zip(cuts, cuts[1:] if len(ids) >= most
                                                        else [len(ids)]))]
            columns = list(zip(*rows)) or [[]] * 5
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(tokenise, PIECES)


def pack(pieces: DataFrame, capacity: Capacity = Capacity(), rule: str = "norm") -> DataFrame:
    """Add sequence_id and offset to pieces that have a `length` of 1 token or more.

    Offsets within a sequence start at 0 and leave no gap.
    """
    pieces = written(pieces)  # sorting reads its input twice, and tokenising is the costly part
    order = [c for c in ("doc_id", "piece", "ids_crc32") if c in pieces.columns]
    rows = ranked(pieces.withColumn("_shorter", -F.col("length")), ["_shorter", *order], "_rank")
    counts = {r["length"]: r["count"] for r in rows.groupBy("length").count().collect()}
    plan = plan_packing(counts, capacity, rule)

    @F.pandas_udf("sequence_id long, offset long")
    def place(rank: pd.Series, length: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(plan.first, rank, "right") - 1
        within = rank.to_numpy() - plan.first[at]
        return pd.DataFrame({"sequence_id": plan.sequence[at] + within // plan.per[at],
                             "offset": plan.offset[at] + within % plan.per[at] * length.to_numpy()})

    return (rows.withColumn("_place", place("_rank", "length"))
                .select(*pieces.columns, "_place.sequence_id", "_place.offset"))


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The byte-level BPE vocabulary of 50 thousand tokens, as ranks."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token pieces, packed into sequences of 2048 tokens."""
    return pack(cut_into_pieces(documents(spark, data_dir), read_ranks()))
