"""Minimal keys, dependencies and matching columns against plain Python on small random tables."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest

from harmonia.operators import compare, keys

NAMES = ["a", "b.c", "d", "e", "f"]


def all_minimal_keys(rows: list[tuple]) -> set[tuple[str, bool]]:
    rows, found = set(rows), []
    for size in range(1, len(NAMES) + 1):
        for chosen in itertools.combinations(range(len(NAMES)), size):
            if any(set(k) <= set(chosen) for k in found):
                continue
            if rows and len({tuple(r[i] for i in chosen) for r in rows}) == len(rows):
                found.append(chosen)
    return {(",".join(NAMES[i] for i in k), any(r[i] is None for r in rows for i in k)) for k in found}


def random_rows(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    rows = [
        (draw.choice([None, 1, 2, 3]), draw.choice(["x", "X", "x ", None]), draw.randint(0, 5), draw.choice([0.0, 1.5, None]), draw.randint(0, 12 * seed))
        for _ in range(12 * seed)
    ]
    return rows + rows[: 5 * seed]


@pytest.mark.parametrize("seed", [0, 1, 2, 4])
def test_minimal_keys_equal_trying_all_sets(spark, seed):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, "a int, `b.c` string, d long, e double, f int")
    got = keys.composite_keys(spark, {"t": df}).collect()
    assert {(r.key_columns, r.has_nulls) for r in got} == all_minimal_keys(rows)
    assert all(r.width == len(r.key_columns.split(",")) for r in got)


@pytest.mark.parametrize("seed", [2, 4])
def test_sets_are_tried_on_parts_of_a_large_table_first(spark, monkeypatch, seed):
    rows, tried, whole = random_rows(seed), [], keys.equal_pairs

    def pairs(rows, names, sets, parts, seed):
        tried.append(parts)
        return whole(rows, names, sets, parts, seed)

    monkeypatch.setattr(keys, "FIRST", 1)
    monkeypatch.setattr(keys, "equal_pairs", pairs)
    df = spark.createDataFrame(rows, "a int, `b.c` string, d long, e double, f int")
    got = keys.composite_keys(spark, {"t": df}).collect()
    assert {(r.key_columns, r.has_nulls) for r in got} == all_minimal_keys(rows)
    assert any(parts > 1 for parts in tried)


def test_key_search_skips_sets_ruled_out():
    sets = {0b001, 0b010, 0b100}
    assert keys.open_sets(sets, 0b011, 3) == {0b100}
    assert keys.open_sets({0b100}, 0b110, 3) == {0b101}
    # A column that no open set uses can still complete a key.
    assert keys.open_sets({0b001}, 0b011, 4) == {0b101, 0b1001}


@pytest.mark.parametrize("seed", [0, 3])
def test_dependencies_equal_a_check_of_all_pairs(spark, seed):
    rows = random_rows(seed)
    df = spark.createDataFrame(rows, "a int, `b.c` string, d long, e double, f int")
    want = {}
    for i, j in itertools.permutations(range(len(NAMES)), 2):
        groups = defaultdict(Counter)
        for r in rows:
            groups[r[i]][r[j]] += 1
        left_out = sum(g.total() - max(g.values()) for g in groups.values())
        shared = sum(g.total() for g in groups.values() if g.total() > 1)
        want[NAMES[i], NAMES[j]] = (left_out, 100 * left_out / len(rows) if rows else None, shared)
    got = {(r.determinant, r.dependent): tuple(r)[2:] for r in keys.dependencies(df).collect()}
    assert got == {k: pytest.approx(v) for k, v in want.items()}


def test_unique_values_are_paired_with_no_column(spark, monkeypatch):
    # Pairs that hold a value occurring once tell nothing, and there are as many as rows.
    paired, whole = [], keys.pair_counts

    def counts(rows, pairs, width):
        paired.append(whole(rows, pairs, width))
        return paired[-1]

    monkeypatch.setattr(keys, "pair_counts", counts)
    df = spark.range(1000).selectExpr("id", "id % 3 AS a", "id % 6 AS b", "concat('x', if(id < 990, id, 990)) AS c")
    got = {(r.determinant, r.dependent): (r.exceptions, r.shared_rows) for r in keys.dependencies(df).collect()}
    assert got["id", "a"] == (0, 0) and got["b", "a"] == (0, 1000) and got["a", "b"] == (499, 1000)
    assert got["c", "b"] == (8, 10) and got["a", "id"] == (997, 1000) and got["a", "c"] == (990, 1000)
    assert sum(c.count() for c in paired) < 100


@pytest.mark.parametrize("combined", [1, 8, 60])
def test_dependencies_do_not_change_with_the_size_of_blocks(spark, monkeypatch, combined):
    df = spark.createDataFrame(random_rows(4), "a int, `b.c` string, d long, e double, f int")
    want = set(keys.dependencies(df).collect())
    monkeypatch.setattr(keys, "COMBINED", combined)
    assert set(keys.dependencies(df).collect()) == want


def test_columns_match_by_their_values(spark):
    a = spark.createDataFrame([(1, "x", None), (1, "y", None), (2, "1", None)], "day int, word string, none double")
    b = spark.createDataFrame([(1.0, "X", 7), (2.0, "y", 7), (None, None, 2)], "arrival double, code string, seven long")
    got = {(r.column_a, r.column_b): (round(r.overlap, 9), r.proposed) for r in compare.match_columns(spark, a, b).collect()}
    assert len(got) == 9
    assert {k: v for k, v in got.items() if v[0]} == {
        ("day", "arrival"): (round(1 / 2 + 1 / 3, 9), True),
        ("day", "seven"): (round(1 / 3, 9), False),
        ("word", "code"): (round(1 / 3, 9), True),
    }


def test_day_columns_match_under_different_names(spark, small):
    from harmonia.plans import comparison

    proposed = comparison.match_columns(spark, small).where("proposed").select("column_a", "column_b")
    assert ("arrival_date_day_of_month", "arrival_date") in {tuple(r) for r in proposed.collect()}
