"""Landed CSV parsing. All review lines here are made up for the test."""

from revlens.operators import merge
from revlens.plans import ingest
from revlens.sources import landed_csv, tables

H = landed_csv.HEADER


def _lines(spark, files):
    rows = [(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


def _scan(lines):
    return list(landed_csv.scan_records(list(enumerate(lines, start=1))))


def test_scanner_quotes_commas_and_line_breaks():
    recs = _scan([
        H,
        'B1,"[0, 1]",5,"say ""hi, there"", ok","01 2, 2014",A1,"Name, Jr",Top,1388620800',
        'B2,"[0, 0]",4,"first line',
        '',
        'second line","01 3, 2014",A2,N,Ok,1388707200\r',
        '',
        H,
        'B3,x,4,t,d,A3,N,S,1',
    ])
    kinds = [(r[0], r[1]) for r in recs]
    assert kinds == [(1, "header"), (2, "record"), (3, "record"), (6, "blank"), (7, "header"), (8, "record")]
    assert recs[1][2][3] == 'say "hi, there", ok' and recs[1][2][6] == "Name, Jr"
    assert recs[2][2][3] == "first line\n\nsecond line" and recs[2][4] == 3
    assert recs[2][2][8] == "1388707200"
    assert all(len(r[2]) == 9 and not r[3] for r in recs if r[1] == "record")


def test_scanner_flags_malformed_and_unterminated_records():
    recs = _scan(['B1,"bad"x,5,t,d,A,N,S,1', 'B2,"never closed,5'])
    assert recs[0][3] is True
    assert recs[1][3] is True and recs[1][4] == 1


def test_classification_and_reject_counts(spark):
    files = {"landing/a.csv": [
        H,
        "B1,[1],5,Good,d,A1,N,S,1388620800",
        "B2,[1],5.0,Good,d,A2,N,S,1388620800",
        "B3,[1],4,Good,d,A3,N,S,n/a",
        "B4,[1],five,Good,d,A4,N,S,n/a",
        "B5,[1],4,Good,d,A5,N,S",
        "B6,[1],4,Good,d,A6,N,S,1,extra",
        "",
        ",[1],,Good,d,A7,,S,",
        "B8,[1],-1,Good,d,A8,N,S,-5",
    ], "landing/b.csv": [H]}
    scanned = landed_csv.scan_landed_lines(_lines(spark, files))
    classified = landed_csv.classify_records(scanned)
    reasons = {r.line_no: r.reason for r in classified.collect()}
    assert reasons == {2: None, 3: "bad_rating", 4: "bad_epoch", 5: "bad_rating", 6: "bad_field_count",
                       7: "bad_field_count", 9: None, 10: None}
    loaded = {r.line_no: r for r in landed_csv.loaded_records(classified).collect()}
    assert loaded[9].asin is None and loaded[9].overall is None and loaded[9].unixReviewTime is None
    assert loaded[10].overall == -1 and loaded[10].unixReviewTime == -5
    counts = {r.file_name: r for r in landed_csv.reject_counts(scanned).collect()}
    a = counts["landing/a.csv"]
    assert (a.lines, a.records_ok, a.bad_field_count, a.bad_rating, a.bad_epoch,
            a.headers_skipped, a.blank_lines) == (10, 3, 2, 2, 1, 1, 1)
    b = counts["landing/b.csv"]
    assert (b.lines, b.records_ok, b.headers_skipped) == (1, 0, 1)


def test_ingest_rerun_keeps_each_file_once(spark, scratch):
    files = {"landing/a.csv": [H, "B1,[1],5,Good,d,A1,N,S,1"], "landing/b.csv": [H, "B2,[1],4,Ok,d,A2,N,S,2"]}
    classified = landed_csv.classify_records(landed_csv.scan_landed_lines(_lines(spark, files)))
    first = sorted(tuple(r) for r in ingest.ingest_landed(classified, scratch).collect())
    again = sorted(tuple(r) for r in ingest.ingest_landed(classified, scratch).collect())
    assert first == again and len(first) == 2


def _stored(spark, rows):
    return spark.createDataFrame(rows, "review_id long, asin string, helpful string, overall int, "
                                       "reviewText string, reviewTime string, reviewerID string, "
                                       "reviewerName string, summary string, unixReviewTime long")


def _records(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, asin string, helpful string, "
                                       "overall int, reviewText string, reviewTime string, reviewerID string, "
                                       "reviewerName string, summary string, unixReviewTime long")


def test_upsert_rules_and_rerun(spark):
    stored = _stored(spark, [
        (1, "B1", None, 5, "old", None, "A1", "n", "s", 100),
        (2, "B1", None, 4, "older twin", None, "A1", "n", "s", 90),
        (3, "B2", None, 2, "kept", None, "A2", "n", "s", 200),
        (4, None, None, 3, "no product", None, "A3", "n", "s", 50),
        (5, "B5", None, 1, "null time", None, "A5", "n", "s", None),
    ])
    records = _records(spark, [
        ("f1", 2, "B1", None, 1, "edited", None, "A1", "n", "s", 150),
        ("f1", 3, "B2", None, 5, "too old", None, "A2", "n", "s", 150),
        ("f1", 4, "B9", None, 4, "new one", None, "A9", "n", "s", 10),
        ("f1", 5, "B5", None, 5, "now dated", None, "A5", "n", "s", 7),
        ("f2", 2, "B8", None, 4, "new two", None, "A8", "n", "s", None),
        ("f2", 3, None, None, 4, "unmatched", None, "A7", "n", "s", 1),
    ])
    merged = merge.upsert_reviews(stored, records, next_id=100)
    got = {r.review_id: (r.asin, r.reviewText) for r in merged.collect()}
    assert merged.count() == len(got) == 7
    assert {i: row for i, row in got.items() if i < 100} == {
        1: ("B1", "edited"), 3: ("B2", "kept"), 4: (None, "no product"), 5: ("B5", "now dated")}
    assert {row for i, row in got.items() if i >= 100} == {
        ("B9", "new one"), ("B8", "new two"), (None, "unmatched")}
    again = merge.upsert_reviews(merged, records.where("asin is not null"), next_id=1000)
    assert sorted(map(str, again.collect())) == sorted(map(str, merged.collect()))


def test_chunked_scan_equals_sequential_reading(spark):
    """Small chunks cut records and quoted line breaks at every position."""
    lines = [
        H, 'B1,"[0, 1]",5,"a',  '', 'b', 'c","d",A1,N,S,1', 'B2,x,4,t,d,A2,N,S,2', '',
        'B3,"[0, 1]",5,"long', 'x', 'y', 'z', 'w","d",A3,N,S,3', H, 'B4,"x""y",4,t,d,A4,N,S,4\r',
        'B5,"oops"z,4,t,d,A5,N,S,5', 'B6,"open', 'more', 'B7,x,4,t,d,A7,N,S,7',
    ]
    files = {"f1.csv": lines, "f2.csv": lines[:6]}
    want = sorted((name, *[tuple(v) if isinstance(v, list) else v for v in rec])
                  for name, ls in files.items()
                  for rec in landed_csv.scan_records(list(enumerate(ls, start=1))))
    for chunk in (1, 2, 3, 5, 100):
        got = landed_csv.scan_landed_lines(_lines(spark, files), chunk_lines=chunk).collect()
        got = sorted((r.file_name, r.line_no, r.kind, tuple(r.fields) if r.fields is not None else None,
                      r.malformed, r.n_lines, r.raw) for r in got)
        assert got == want, chunk


def test_chunked_scan_on_landed_files(spark, data_root):
    import os
    lines = spark.read.parquet(os.path.join(data_root, "sf0.01", "review_lines.parquet"))
    rows = lines.collect()
    by_file = {}
    for r in rows:
        by_file.setdefault(r.file_name, []).append((r.line_no, r.line))
    want = sorted((f, *[tuple(v) if isinstance(v, list) else v for v in rec])
                  for f, ls in by_file.items() for rec in landed_csv.scan_records(sorted(ls)))
    got = landed_csv.scan_landed_lines(lines, chunk_lines=37).collect()
    got = sorted((r.file_name, r.line_no, r.kind, tuple(r.fields) if r.fields is not None else None,
                  r.malformed, r.n_lines, r.raw) for r in got)
    assert got == want


def test_scanner_agrees_with_sparks_csv_reader(spark, scratch):
    """Well-formed records (made up for the test) read both ways."""
    lines = [H,
             'B1,"[0, 1]",5,"say ""hi, there"", ok","01 2, 2014",A1,"Name, Jr",Top,1388620800',
             'B2,"[0, 0]",4,"first line',
             'second line","01 3, 2014",A2,N,"Ok, fine",1388707200',
             'B3,,1,"<p>tags</p>",,A3,,Meh,',
             'B4,"[2, 3]",2,plain text,"02 7, 2013",A4,"Q ""Q"" q",Bad,1360195200']
    path = scratch + "/f.csv"
    with open(path, "w") as f:
        f.write("\n".join(lines) + "\n")
    schema = ", ".join(f"{c} {'INT' if c == 'overall' else 'BIGINT' if c == 'unixReviewTime' else 'STRING'}"
                       for c in landed_csv.REVIEW_COLUMNS)
    theirs = sorted(tuple(r) for r in tables.csv_scan(spark, path, schema=schema).collect())
    scanned = landed_csv.scan_landed_lines(_lines(spark, {"f.csv": lines}), chunk_lines=2)
    ours = landed_csv.loaded_records(landed_csv.classify_records(scanned)).drop("file_name", "line_no")
    assert sorted(tuple(r) for r in ours.collect()) == theirs
