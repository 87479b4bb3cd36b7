"""Round trip: records written by Python's csv module come back field for
field from the chunked scan. The records are generated for the test."""

import csv
import io

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from revlens.sources import landed_csv

FIELD = st.text(alphabet='ab ,"\n\t<>é', max_size=12)
RECORD = st.lists(FIELD, min_size=9, max_size=9).filter(lambda r: r[0] != "" or r[1] != "")


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(RECORD, min_size=1, max_size=25), st.integers(min_value=1, max_value=7))
def test_written_records_come_back(spark, records, chunk):
    buf = io.StringIO()
    writer = csv.writer(buf, lineterminator="\n")
    writer.writerow(landed_csv.REVIEW_COLUMNS)
    starts = []
    for r in records:
        starts.append(buf.getvalue().count("\n") + 1)
        writer.writerow(r)
    lines = buf.getvalue().split("\n")[:-1]
    df = spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(lines)],
                               "file_name string, line_no long, line string")
    got = {r.line_no: (list(r.fields), r.malformed)
           for r in landed_csv.scan_landed_lines(df, chunk_lines=chunk).where("kind = 'record'").collect()}
    assert got == {s: (r, False) for s, r in zip(starts, records)}
