"""Profiles on small frames built here, covering nulls, repeats, ties and empty tables."""

from __future__ import annotations

import math
import os

import pytest

from harmonia.operators import compare, profile, quality
from harmonia.plans import profiling
from tests.conftest import data_dir


def by_key(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_null_counts_as_one_distinct_value(spark):
    df = spark.createDataFrame([("x",), ("y",), (None,), ("x",), (None,)], "c string")
    row = profile.column_profile(spark, {"s": df}).collect()[0]
    assert (row.row_count, row.null_count, row.distinct_count) == (5, 2, 3)
    assert row.null_pct == pytest.approx(40.0)
    assert row.uniqueness_pct == pytest.approx(60.0)


def test_doubles_compare_by_value_and_strings_exactly(spark):
    df = spark.createDataFrame(
        [(0.0, "a"), (-0.0, "A"), (1.5, "a "), (1.5, " a"), (None, None)], "d double, s string"
    )
    rows = by_key(profile.column_profile(spark, {"s": df}).collect(), "column")
    assert rows[("d",)].distinct_count == 3  # 0.0 and -0.0 are one value, plus 1.5 and null
    assert rows[("s",)].distinct_count == 5  # case and white space make different strings


def test_empty_source_gives_zero_counts_and_null_percentages(spark):
    df = spark.createDataFrame([], "a int, b string")
    rows = profile.column_profile(spark, {"e": df}).collect()
    assert len(rows) == 2
    for r in rows:
        assert (r.row_count, r.null_count, r.distinct_count) == (0, 0, 0)
        assert r.null_pct is None and r.uniqueness_pct is None
    classes = profile.cardinality_class(spark, {"e": df}).collect()
    assert {r["class"] for r in classes} == {"low"}
    assert profile.key_candidates(spark, {"e": df}).count() == 0
    counts = profile.row_counts({"e": df}).collect()
    assert counts[0].n == 0
    dup = quality.duplicate_rows({"e": df}).collect()[0]
    assert (dup.rows, dup.distinct_rows, dup.duplicate_rows, dup.max_copies) == (0, 0, 0, 0)


def test_columns_with_nulls_rank_ties_by_position(spark):
    df = spark.createDataFrame(
        [(None, None, 1, None), (1, None, 2, None), (2, 3, 3, 4)], "a int, b int, c int, d int"
    )
    rows = profile.columns_with_nulls({"s": df}).orderBy("rank").collect()
    assert [(r.column, r.null_count, r.rank) for r in rows] == [("b", 2, 1), ("d", 2, 2), ("a", 1, 3)]
    assert {r.columns_total for r in rows} == {4}


def test_type_histogram_ranks_by_count_then_first_position(spark):
    df = spark.createDataFrame([], "s string, i int, d double, j int, t string")
    rows = compare.type_histogram(spark, {"x": df}).orderBy("rank").collect()
    assert [(r.dtype, r.n, r.rank) for r in rows] == [("string", 2, 1), ("int", 2, 2), ("double", 1, 3)]


def test_key_candidates_need_no_nulls_and_no_repeats(spark):
    df = spark.createDataFrame(
        [(1, "a", 1), (2, "b", None), (3, "B", 3)], "id int, code string, maybe int"
    )
    keys = {r.column for r in profile.key_candidates(spark, {"s": df}).collect()}
    assert keys == {"id", "code"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_distinct_within_ten_percent(spark, folder):
    path = os.path.join(data_dir(), folder)
    exact = by_key(profiling.distinct_profile(spark, path).collect(), "source", "column")
    approx = by_key(profiling.distinct_profile_approx(spark, path).collect(), "source", "column")
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        a = approx[key]
        assert a.ordinal == e.ordinal
        if e.distinct_count <= 1:
            assert a.distinct_count == e.distinct_count
        assert abs(a.distinct_count - e.distinct_count) <= 0.1 * e.distinct_count


def test_profile_does_not_change_with_partitioning(spark, small):
    sources = profiling.booking_sources(spark, small)
    spread = {k: v.repartition(5) for k, v in sources.items()}
    assert sorted(profile.column_profile(spark, sources).collect()) == sorted(
        profile.column_profile(spark, spread).collect()
    )


def test_spelling_variants_and_null_like_values(spark):
    # Made-up values: case, space and null-like spellings.
    df = spark.createDataFrame(
        [("Web",), ("web",), (" Web",), ("Agency",), ("N/A",), ("  ",), ("",), (None,), ("none",)],
        "seg string",
    )
    variants = quality.spelling_variants({"s": df}).collect()
    assert {(r.normal_form, r.spellings, r.rows) for r in variants} == {("web", 3, 3), ("", 2, 2)}
    like = quality.null_like_values({"s": df}).collect()[0]
    assert (like["values"], like.blank, like.tokens) == (8, 2, 2)


def test_low_cardinality_values_render_values_as_text(spark):
    df = spark.createDataFrame([(1, 2.5, "x"), (1, None, "x"), (None, 2.5, "y")], "i int, d double, s string")
    rows = quality.low_cardinality_values(spark, {"t": df}).collect()
    got = {(r.column, r.value, r.n) for r in rows}
    assert got == {
        ("i", "1", 2), ("i", None, 1),
        ("d", "2.5", 2), ("d", None, 1),
        ("s", "x", 2), ("s", "y", 1),
    }


def test_value_overlap_counts_each_side(spark):
    a = spark.createDataFrame([(1,), (2,), (2,), (None,)], "v int")
    b = spark.createDataFrame([(2,), (3,), (4,)], "v int")
    row = compare.value_overlap(spark, a, b).collect()[0]
    assert (row.a_only, row.b_only, row.both) == (1, 2, 1)


def test_castability_rules(spark):
    # Made-up values of a column typed differently on each side.
    a = spark.createDataFrame([(" 12 ",), ("+7",), ("July",), ("1.5",), ("99999999999",), (None,)], "c string")
    b = spark.createDataFrame([(1,), (2,)], "c int")
    rows = by_key(compare.castability_profile(spark, a, b, "a", "b").collect(), "source")
    assert (rows[("a",)].n_values, rows[("a",)].n_castable) == (5, 2)
    assert (rows[("b",)].n_values, rows[("b",)].n_castable) == (2, 2)


def test_percent_is_hundred_times_count_over_total(spark):
    df = spark.createDataFrame([(None,)] * 1 + [(1,)] * 6, "c int")
    row = profile.null_profile({"s": df}).collect()[0]
    assert row.null_pct == 100.0 * 1 / 7
    assert not math.isnan(row.null_pct)


def test_approximate_counts_hold_empty_strings(spark):
    df = spark.createDataFrame([("", ""), ("", "a")], "only string, both string")
    got = {r.column: r.distinct_count for r in profile.distinct_profile_approx({"t": df}).collect()}
    assert got == {"only": 1, "both": 2}


def grouped_texts(df) -> list[str]:
    """Lines of the plan that group by a column of texts."""
    plan = df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    return [line for line in plan if "Aggregate [" in line and ("word" in line or "__v#" in line.split("]")[0])]


def test_duplicate_rows_hold_no_texts_in_memory(spark):
    rows = [("a", None), (None, "a"), ("a", None), ("A", "a"), (None, None), (None, None), (None, None)]
    found = quality.duplicate_rows({"s": spark.createDataFrame(rows, "word string, other string")})
    assert [tuple(r) for r in found.collect()] == [("s", 7, 4, 3, 3)]
    assert not grouped_texts(found)


def test_only_values_with_variants_are_counted_as_texts(spark, monkeypatch):
    kept, whole = [], quality.stored_once

    def stored(df, purpose):
        kept.append(whole(df, purpose))
        assert not grouped_texts(df)
        return kept[-1]

    monkeypatch.setattr(quality, "stored_once", stored)
    df = spark.range(1000).selectExpr("concat('Word ', id % 500, if(id = 7, ' ', '')) AS word")
    assert [tuple(r) for r in quality.spelling_variants({"s": df}).collect()] == [("s", "word", "word 7", 2, 2)]
    assert [k.count() for k in kept] == [1]
