"""Any list of field values, written as a CSV line, splits back into exactly those values."""

from __future__ import annotations

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from harmonia.sources import extracts

FIELD_TEXT = st.text(
    alphabet=st.sampled_from(list('ab ,"éñ\t;xyz0129.-') + [" "]), max_size=12
)


def csv_line(values: list[str]) -> str:
    out = io.StringIO()
    csv.writer(out, lineterminator="").writerow(values)
    return out.getvalue()


@settings(max_examples=30, deadline=None)
@given(st.lists(st.lists(FIELD_TEXT, min_size=1, max_size=6), min_size=1, max_size=25))
def test_split_then_unquote_round_trips(spark, rows):
    lines = [csv_line(r) for r in rows]
    # A single empty field writes as an empty line, which is skipped as a record.
    kept = [(i, r, line) for i, (r, line) in enumerate(zip(rows, lines)) if line != ""]
    if not kept:
        return
    df = spark.createDataFrame([(i, line) for i, _, line in kept], "i int, line string")
    got = (
        df.select(
            "i",
            extracts.quotes_pair(F.col("line")).alias("ok"),
            F.transform(extracts.split_fields(F.col("line")), extracts.unquote).alias("fields"),
        )
        .orderBy("i")
        .collect()
    )
    assert [(r.ok, r.fields) for r in got] == [(True, values) for _, values, _ in kept]
