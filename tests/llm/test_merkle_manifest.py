"""The hash tree of a table against a plain version with hashlib."""

import hashlib
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from revlens.llm.merkle_manifest import build_manifest, check_rows, checked_documents, row_digest

SCHEMA = "doc_id long, source string, text string, size long"


def sha(parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(*values):
    return sha("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


def levels(nodes):
    out = [nodes]
    while len(out[-1]) > 1:
        out.append([sha(out[-1][i:i + 16]) for i in range(0, len(out[-1]), 16)])
    return out


def plain(rows, old, new):
    """(key, leaf, subroot, root, proof, folded root) of every row (key, group, ...)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, old(r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: levels([old(r) for r in groups[g]]) for g in names}
    top = levels([trees[g][-1][0] for g in names])
    out = []
    for number, g in enumerate(names):
        for i, row in enumerate(groups[g]):
            siblings, value = [], new(row)
            for tree, at in ((trees[g], i), (top, number)):
                for level in tree[:-1]:
                    start, slot = at // 16 * 16, at % 16
                    run = level[start:start + 16]
                    siblings += run[:slot] + run[slot + 1:]
                    run[slot] = value
                    value, at = sha(run), at // 16
            out.append((row[0], old(row), trees[g][-1][0], top[-1][0], sha(siblings), value))
    return out


@pytest.fixture(scope="module")
def rows():
    """Made-up rows: one large source, many small ones, null and empty values, repeated rows."""
    out = [(i, "big", f"Text {i}", i) for i in range(300)]
    out += [(1000 + i, f"s{i % 40}é", "Wörter " * i, None) for i in range(60)]
    return out + [(5, None, None, None), (None, None, "", 1), (None, "big", "x", 1), (7, "alone", "Y", 0), out[3], out[3]]


def test_rows_are_checked_against_the_tree(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7).withColumn("group", F.lit("clash"))
    names = ["doc_id", "source", "size", "text"]
    digest = row_digest([F.col(n) for n in names])
    changed = F.when(F.col("doc_id") % 3 == 0, row_digest([*map(F.col, names[:3]), F.upper("text")])).otherwise(digest)
    found = check_rows(build_manifest(docs, digest, "doc_id", "source", changed)).collect()
    old = lambda r: leaf_of(r[0], r[1], r[3], r[2])
    new = lambda r: leaf_of(r[0], r[1], r[3], r[2] and r[2].upper()) if r[0] is not None and r[0] % 3 == 0 else old(r)
    assert sorted(str(tuple(r)[:6]) for r in found) == sorted(str(r) for r in plain(rows, old, new))
    assert all(r.verified == (r.folded_root == r.root) for r in found)
    assert {r.verified for r in found} == {True, False}


def test_an_empty_table_has_no_manifest(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert check_rows(build_manifest(none, row_digest([F.col("text")]), "doc_id", "source")).count() == 0


def test_lower_cased_documents_fail(spark, small_dir):
    found = {r.doc_id: r.verified for r in checked_documents(spark, small_dir).collect()}
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    capitals = {i for i, t in texts.items() if t and any("A" <= c <= "Z" for c in t)}
    assert {i for i, ok in found.items() if not ok} == {i for i in capitals if crc32(str(i).encode()) % 5 == 0}
    assert len(found) == len(texts)
