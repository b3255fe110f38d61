"""The exact column profile equals a plain-Python count on generated tables."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from harmonia.operators import profile

TEXT = st.one_of(st.none(), st.sampled_from(["a", "A", " a", "a ", "", "é", "É", "NA"]))
NUMBER = st.one_of(st.none(), st.sampled_from([0.0, -0.0, 1.5, 2.0, -3.25]))
WHOLE = st.one_of(st.none(), st.integers(min_value=-3, max_value=3))
ROWS = st.lists(st.tuples(TEXT, NUMBER, WHOLE), max_size=40)


def _key(v):
    return 0.0 if v == 0.0 and isinstance(v, float) else v


@settings(max_examples=25, deadline=None)
@given(ROWS)
def test_column_profile_equals_plain_count(spark, rows):
    df = spark.createDataFrame(rows, "s string, d double, i int")
    got = {r.column: r for r in profile.column_profile(spark, {"t": df}).collect()}
    for ordinal, name in enumerate(["s", "d", "i"]):
        values = [row[ordinal] for row in rows]
        r = got[name]
        assert r.ordinal == ordinal + 1
        assert r.row_count == len(rows)
        assert r.null_count == sum(v is None for v in values)
        assert r.distinct_count == len({_key(v) for v in values})
        if rows:
            assert r.null_pct == 100.0 * r.null_count / len(rows)
        else:
            assert r.null_pct is None and r.uniqueness_pct is None
