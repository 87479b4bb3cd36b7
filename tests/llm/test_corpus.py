"""Corpus operators against brute-force versions on small made-up documents."""

import hashlib
import os
import random
import re
import time
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from revlens.llm import (curve_shards, decontamination, exact_copies, language_mixture, license_scan,
                         sequence_packing, similar_documents, text_quality, toxicity)
from revlens.llm.components import connect
from revlens.llm.frames import fold, written

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def rows():
    """Invented texts with near and exact copies, nulls, blanks, repeated rows and a long text."""
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdeñß", k=pick.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(pick.choices(words, k=pick.randint(1, 90))) for _ in range(60)]
    for text in texts[:25]:
        near = text.split(" ")
        near[len(near) // 2] = "changed"
        texts += [" ".join(near), text.replace(" ", "  ").upper(), text]
    texts += [None, "", " \t\n", "one", "long " * 3000 + " ".join(pick.choices(words, k=3000))]
    out = [(i, t, "en", "web", None) for i, t in enumerate(texts)]
    return [*out, out[3], (None, texts[4], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).withColumn("row", F.lit("clash"))


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, rows, none):
    key = lambda t: hashlib.sha256(re.sub(r"[\x20\x09-\x0D]+", " ", t or "").encode()).hexdigest()
    groups = {}
    for row in rows:
        groups.setdefault(key(row[1]), []).append(row[0])
    found = exact_copies.find_copies(docs, block_bytes=64).collect()
    assert len(found) == len(rows) and sum(r.kept for r in found) == len(groups)
    for r in found:
        ids = groups[r.text_sha256]
        assert r.doc_id in ids and r.group_size == len(ids)
        assert r.keep_id == min((i for i in ids if i is not None), default=None)
    assert exact_copies.find_copies(none).count() == 0


def test_similar_documents(docs, rows, none):
    sets = []
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), row[1] or ""))
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    low = lambda g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None)
    want = sorted(str((r[0], len(s), low(g))) for r, s, g in zip(rows, sets, group))
    found = similar_documents.link_similar(docs)
    assert sorted(str(tuple(r)[:3]) for r in found.collect()) == want
    kept = similar_documents.keep_one_of_similar(docs)
    some = len({g for g, s in zip(group, sets) if s})
    assert kept.columns == docs.columns and kept.where("text rlike '[^\\\\s]'").count() == some
    assert similar_documents.link_similar(none).count() == 0


def test_connected_components(spark):
    pick = random.Random(1)
    edges = [(pick.randrange(300), pick.randrange(300)) for _ in range(200)] + [(i, i + 1) for i in range(400, 450)]
    group = {n: n for e in edges for n in e}
    for a, b in edges * 60:
        group[a] = group[b] = min(group[a], group[b])
    linked = {n for a, b in edges if a != b for n in (a, b)}
    found = {r.node: r.component for r in connect(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: g for n, g in group.items() if n in linked}


def test_shards_are_runs_of_the_curve(docs, rows, none):
    found = curve_shards.shard_by_curve(docs, ["lang", "doc_id"], ["doc_id", "text"], shards=7).collect()
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    sizes = [len(s) for s in slots.values()]
    assert len(found) == len(rows) and len(slots) == 7 and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    cells = np.array(np.meshgrid(*[np.arange(8)] * 3)).reshape(3, -1).T
    index = curve_shards.hilbert_index(cells, 3)
    steps = np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1)
    assert sorted(index) == list(range(512)) and set(steps) == {1}
    assert curve_shards.shard_by_curve(none, ["lang"], ["doc_id"]).count() == 0


def test_packing_round_trip(docs, rows, none):
    pieces = sequence_packing.cut_into_pieces(docs, sequence_packing.read_ranks(), most=256)
    packed = sequence_packing.pack(pieces, sequence_packing.Capacity(256, 256, 256 ** 2)).collect()
    filled = {}
    for r in packed:
        filled.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in filled.values():
        ends = np.cumsum([0, *[n for _, n in sorted(parts)]])
        assert [o for o, _ in sorted(parts)] == list(ends[:-1]) and ends[-1] <= 256
    total = sum(r.length for r in packed)
    assert len(filled) <= -(-total // 256) * 11 / 9 + 1
    assert sum(r.piece == 0 for r in packed) == len(rows)
    assert sequence_packing.pack(sequence_packing.cut_into_pieces(none, sequence_packing.read_ranks())).count() == 0


def test_special_tokens_in_texts(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["a <|endoftext|> b", "<|endoftext|><|endoftext|>", "x<|endoftext|>\n  y", "a <|endoftext| > b", "",
             " " * 1_000_000 + "x", "a" + "\n" * 5001, "a" + " " * 3000 + "<|endoftext|>" + " \t" * 999 + ".b", "\u3000 " * 800 + "\x1cé"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ids = [np.array([*tokenizer.encode(text).ids, 0], "<u4") for text in texts]
    pieces = sequence_packing.cut_into_pieces(docs, sequence_packing.read_ranks()).collect()
    for r in pieces:
        assert r.ids_crc32 == crc32(ids[r.doc_id][r.start:r.start + r.length].tobytes())
    for i, own in enumerate(ids):
        assert sum(r.length for r in pieces if r.doc_id == i) == len(own)


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_packing_keeps_every_capacity(rule):
    capacity = sequence_packing.Capacity(100, 5, 6000)
    counts = {70: 3, 40: 9, 30: 11, 7: 50, 1: 31}
    plan = sequence_packing.plan_packing(counts, capacity, rule)
    lengths = np.repeat(sorted(counts, reverse=True), [counts[n] for n in sorted(counts, reverse=True)])
    at = np.searchsorted(plan.first, np.arange(len(lengths)), "right") - 1
    sequence = plan.sequence[at] + (np.arange(len(lengths)) - plan.first[at]) // plan.per[at]
    for weights, most in ((lengths, 100), (np.ones(len(lengths)), 5), (lengths ** 2, 6000)):
        assert np.bincount(sequence, weights).max() <= most
    assert sequence.max() + 1 == plan.sequences


def test_edited_benchmark_passages(spark, docs, none):
    passage = "in the village by the long grey river an old clockmaker kept seven tin birds that sang at noon each day"
    edited = passage.replace("grey", "gray").replace("seven", "sevn")
    texts = [(1, f"Before. {passage.upper()} After."), (2, f"x\n{edited}\ny"), (3, "birds " * 50), (4, None), (5, "")]
    bench = spark.createDataFrame([(7, passage), (8, "short"), (None, passage), (9, None)], "item_id long, text string")
    found = decontamination.add_leaks(spark.createDataFrame(texts, "doc_id long, text string"), bench)
    got = {r.doc_id: [(x.item_id, x.edits) for x in r.leaks] for r in found.collect()}
    assert got == {1: [(7, 0)], 2: [(7, 2)], 3: [], 4: [], 5: []}
    assert decontamination.add_leaks(docs, bench).where("size(leaks) > 0").count() == 0
    assert decontamination.add_leaks(none, bench).count() == 0


def test_passages_beside_long_repeats():
    """Made-up texts with rulers and table rules, which the passages have too."""
    line = "the tin birds of the old clockmaker sang at noon " + "-" * 40 + " and nobody in the village heard them"
    index = decontamination.build_index([(7, line.encode())])
    lookup = np.zeros(1 << 22, bool)
    lookup[decontamination._slots(index.grams)] = True
    for unit in ("-", "- ", "| --- ", "\u2500", "ab"):
        ruler = unit * 200_000
        texts = [ruler, f"{ruler}{line}{ruler}", line.replace("noon", "nooon") + ruler, ruler + "x" + ruler]
        found = decontamination.search([t.encode() for t in texts], index, lookup)
        assert {text for text, *_ in found} == {1, 2}
        short = decontamination.shorten_repeats(texts[3].encode())
        assert len(short) < 700 and b"x" in short
    prose = " ".join(f"word{i}" for i in range(500)).encode()
    assert decontamination.shorten_repeats(prose) == prose


def test_licenses(spark, none):
    texts = [(1, "Use under the MIT License, or under the mit-license."), (2, None), (3, "mit license"),
             (4, "This work is licenced under the GNU General Public License, version 3"), (4, "CC BY NC. cc by nc")]
    found = license_scan.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    got = sorted((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in found if r.n_base)
    assert got == [(1, 10, 2, 1, 6, "mit", "mit"), (4, 6, 2, 0, 3, "cc-by-nc", "cc-by-nc")]
    assert {r.labels for r in found if not r.n_base} == {"", "gpl-3"}
    assert license_scan.scan_licenses(none).count() == 0


def test_written_rows_leave_no_shuffle_files(spark):
    """A long job would fill the disk with what its steps shuffled."""
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {name for name in disk.getAllBlocks().mkString(" ").split() if name.startswith("shuffle_")}
    before = files()
    rows = written(spark.range(1000).selectExpr("id % 7 as k").groupBy("k").count())
    last = time.time() + 20
    while time.time() < last and any(name.endswith(".data") for name in files() - before):
        time.sleep(0.2)
    assert not [name for name in files() - before if name.endswith(".data")]
    assert rows.count() == 7


@pytest.mark.parametrize("job, label, folds, held, least", [
    (toxicity.toxic_documents, "toxic", 3, 1, 0.9), (text_quality.document_quality, "quality", 4, 2, 0.93)])
def test_held_out_accuracy(spark, data_root, job, label, folds, held, least):
    folder = os.path.join(data_root, "sf0.01")
    labels = {r.doc_id: r[label] for r in spark.read.parquet(os.path.join(folder, "labels.parquet")).collect()}
    scored = job(spark, folder).collect()
    assert all(r.held_out == (crc32(str(r.doc_id).encode()) % folds == held) for r in scored)
    right = [r.predicted == labels[r.doc_id] for r in scored if r.held_out and labels.get(r.doc_id) is not None]
    assert np.mean(right) >= least


def test_languages(spark, data_root, docs, rows, none):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    model = language_mixture.train(table.where(fold("doc_id", 5) != 0))
    found = language_mixture.identify(table.where(fold("doc_id", 5) == 0).select("lang", "text"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in found]) >= 0.98
    odd = language_mixture.identify(docs.select("doc_id", "text"), model).collect()
    assert len(odd) == len(rows) and sum(r.lang_pred == "und" for r in odd) == 4
    assert language_mixture.identify(none.select("text"), language_mixture.train(none)).count() == 0


def test_what_each_stage_keeps(spark, scratch):
    """Made-up documents: an original, a copy, the same words on other lines, a benchmark passage, a clean text."""
    pick = random.Random(6)
    words = lambda n: ["".join(pick.choices("abcdefgh", k=7)) for _ in range(n)]
    first, leak, clean = words(80), words(30), words(50)
    broken = "\n".join(" ".join(first[i:i + 20]) for i in range(0, 80, 20))
    texts = [" ".join(first), " ".join(first).upper(), broken, " ".join(words(20) + leak), " ".join(clean) + "\n" + " ".join(first)]
    docs = spark.createDataFrame([(i, t, 0, "x", "y", "z") for i, t in enumerate(texts, 1)],
                                 "doc_id long, text string, n_chars long, _row string, _lines string, _dropped string")
    spark.createDataFrame([(1, " ".join(leak))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    want = [[1, 3, 4, 5], [1, 4, 5], [1, 5], [1, 5]]
    for (_, stage), ids in zip(corpus_pipeline.STAGES[1:], want):
        kept = stage(spark, docs, scratch)
        rows = kept.collect()
        assert sorted({r.doc_id for r in rows}) == ids
        if "text" in kept.columns:
            assert kept.columns == docs.columns and all((r._row, r._lines, r._dropped) == ("x", "y", "z") for r in rows)
            assert all(r.text != texts[4] and r.n_chars == len(r.text) for r in rows)
            docs = spark.createDataFrame(rows, docs.schema)


def test_pipeline(spark, rows, scratch, none):
    texts = [(i, 1 if i % 3 else 0, 0) for i in range(100)]
    bench = spark.createDataFrame([(1, "no document has this passage, which was made up for the test")], "item_id long, text string")
    spark.createDataFrame(texts, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    bench.write.parquet(f"{scratch}/benchmark.parquet")
    for table in (spark.createDataFrame(rows, SCHEMA), none):
        table.write.mode("overwrite").parquet(f"{scratch}/documents.parquet")
        assert "sequence_id" in corpus_pipeline.run(spark, scratch).columns
