"""Column sets that identify rows, and columns that other columns determine.

Every two rows that agree in some columns show that those columns, and all subsets of them, are
no key. Only the smallest sets that no such finding rules out are tried. A set that passes is a
minimal key, since its subsets are ruled out; one that fails brings new findings. So most sets
are never tried, and supersets of keys never are.

A set that is no key mostly shows it early. In a large table, sets are tried on some rows first,
then on all rows whose values in the set fall into a small part of all hashes, then on larger
parts. What passes is tried on all rows, save those that a single column already tells apart.

Dependencies need the sizes of all groups of two columns that hold more than one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from harmonia.operators.profile import literal_rows, percent, sql_name, union_all
from harmonia.sources.tables import stored_once

# Sets tried together, findings taken from each that fails, and about how many rows are looked at
# first. Other numbers give the same result; code for many more sets is too long to be compiled.
TRIED, PAIRS, FIRST = 60, 500, 100_000

# Combinations of values that columns joined to a block may have; another number gives the same result.
COMBINED = 2000


def open_sets(sets: set[int], no_key: int, width: int) -> set[int]:
    """The smallest sets of ``width`` columns (as bits) inside no non-key, after one more non-key.
    ``sets`` are those before it."""
    ruled_out = {s for s in sets if s & no_key == s}
    kept = sets - ruled_out
    further = {s | 1 << i for s in ruled_out for i in range(width) if not no_key >> i & 1}
    return kept | {s for s in further if not any(k & s == k for k in kept)}


def members(columns: int) -> list[int]:
    return [i for i in range(columns.bit_length()) if columns >> i & 1]


def equal_pairs(rows: DataFrame, names: list[str], sets: list[int], parts: int, seed: int) -> dict[int, set[int]]:
    """For each set in which some rows agree: all columns in which such rows agree, as bits.

    Of the values of a set, one in ``parts`` is looked at. Rows are matched by hashes, then
    compared; a set whose rows only have equal hashes may come with columns that do not hold it,
    and is to be tried with another ``seed``.
    """
    hashes = [f"xxhash64({seed}, {i}, {c} IS NULL, {c}) AS h{i}" for i, c in enumerate(names)]
    values = ", ".join(" ^ ".join(f"h{i}" for i in members(s)) for s in sets)
    dealt = rows.selectExpr("__id", *hashes).selectExpr("__id", f"posexplode(array({values})) AS (s, value)")
    groups = dealt.where(f"pmod(value, {parts}) = 0").groupBy("s", "value").agg(F.min("__id").alias("a"), F.max("__id").alias("b"))
    some = groups.where("a < b").groupBy("s", F.expr(f"pmod(xxhash64(value), {PAIRS})").alias("part"))
    pairs = stored_once(some.agg(F.min_by("b", "a").alias("b"), F.min("a").alias("a")), "equal-pairs")
    # There are at most TRIED times PAIRS of them.
    ends = F.broadcast(pairs.select("s", "a", "b", F.explode(F.array("a", "b")).alias("__id")))
    agree = " + ".join(f"IF(count({c}) = 0 OR count({c}) = 2 AND min({c}) = max({c}), {1 << i}L, 0L)" for i, c in enumerate(names))
    found: dict[int, set[int]] = {}
    for r in rows.join(ends, "__id").groupBy("s", "a", "b").agg(F.expr(agree).alias("agree")).select("s", "agree").distinct().collect():
        found.setdefault(sets[r.s], set()).add(r.agree)
    return found


def recurring(rows: DataFrame, column: str) -> DataFrame:
    """The rows that ``column`` alone does not tell apart from all others."""
    hashed = rows.withColumn("__value", F.expr(f"xxhash64({column} IS NULL, {column})"))
    values = hashed.groupBy("__value").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("__value")
    return stored_once(hashed.join(values, "__value").drop("__value"), "recurring-rows")


def minimal_keys(df: DataFrame) -> list[tuple[list[str], bool]]:
    """Every minimal key of the distinct rows, with whether one of its columns holds nulls."""
    names = [f"c{i}" for i in range(len(df.columns))]
    rows = stored_once(df.toDF(*names).distinct().withColumn("__id", F.monotonically_increasing_id()), "distinct-rows")
    nulls = rows.agg(F.count(F.lit(1)), *[F.count_if(F.col(c).isNull()) for c in names]).first()
    if not nulls[0]:
        return []
    parts = nulls[0] // FIRST
    steps, told = [(rows, 1)], []
    if parts > 1:
        some = stored_once(rows.where(f"pmod(xxhash64(__id), {parts}) = 0"), "some-rows")
        steps = [(some, 1), (rows, parts), *([(rows, parts // 16)] if parts >= 32 else []), (rows, 1)]
        distinct = some.agg(*[F.count_distinct(c) for c in names]).first()
        told = sorted(range(len(names)), key=lambda i: -distinct[i])
    again: dict[int, DataFrame] = {}
    passed: dict[int, int] = {}
    sets, seed = {1 << i for i in range(len(names))}, 0
    while waiting := [s for s in sets if passed.get(s, 0) < len(steps)]:
        step = min(passed.get(s, 0) for s in waiting)
        tried = sorted((s for s in waiting if passed.get(s, 0) == step), key=lambda s: (s.bit_count(), s))
        source, share = steps[step]
        if told and step == len(steps) - 1:
            # Rows that the most telling column tells apart need no look at sets that hold it.
            column = next(i for i in told if any(s >> i & 1 for s in tried))
            tried = [s for s in tried if s >> column & 1]
            if column not in again:
                again[column] = recurring(rows, names[column])
            source = again[column]
        tried, seed = tried[:TRIED], seed + 1
        failed = equal_pairs(source, names, tried, share, seed)
        passed.update((s, step + 1) for s in tried if s not in failed)
        # Large sets first: they make most of the others needless.
        for no_key in sorted(set().union(*failed.values()), key=int.bit_count, reverse=True):
            if any(s & no_key == s for s in sets):
                sets = open_sets(sets, no_key, len(names))
    return [([df.columns[i] for i in members(k)], any(nulls[i + 1] for i in members(k))) for k in sorted(sets)]


def composite_keys(spark: SparkSession, sources: dict[str, DataFrame]) -> DataFrame:
    """source, key_columns, width, has_nulls: every minimal key of each source."""
    rows = [
        (source, ",".join(columns), len(columns), has_nulls)
        for source, df in sources.items()
        for columns, has_nulls in minimal_keys(df)
    ]
    types = {"source": T.StringType(), "key_columns": T.StringType(), "width": T.IntegerType(), "has_nulls": T.BooleanType()}
    return literal_rows(spark, rows, T.StructType([T.StructField(c, t) for c, t in types.items()]))


def value_codes(df: DataFrame) -> DataFrame:
    """(codes, more): two numbers per column that stand for its value in each row.

    The hash of a single number or date is one to one. Texts can share a hash, so a second one in
    ``more`` tells them apart; it is 0 for other columns.
    """
    named = [(F.col(sql_name(f.name)), isinstance(f.dataType, T.StringType)) for f in df.schema.fields]
    more = [F.xxhash64(F.lit(1), c) if text else F.lit(0).cast("bigint") for c, text in named]
    return df.select(F.array(*[F.xxhash64(c) for c, _ in named]).alias("codes"), F.array(*more).alias("more"))


def blocks(codes: dict[int, set[int]]) -> list[dict[int, tuple[int, int]]]:
    """Columns of few values, joined to blocks of at most ``COMBINED`` combinations.

    A block is one number, in which the value with code c is the digit ``c % base`` times ``unit``.
    Each column comes with its (unit, base); its codes have different digits.
    """
    found: list[dict[int, tuple[int, int]]] = []
    size = unit = 1
    for i, values in sorted(codes.items(), key=lambda x: len(x[1])):
        base = len(values) ** 2 // 2 + 1
        while len({v % base for v in values}) < len(values):
            base += 1
        if not found or size * len(values) > COMBINED:
            found.append({})
            size = unit = 1
        found[-1][i] = (unit, base)
        size, unit = size * len(values), unit * base
    return found


def pair_counts(rows: DataFrame, pairs: list[tuple[int, int]], width: int) -> DataFrame:
    """pair, a, b, n: rows that hold a in the first and b in the second column of a pair, which is
    numbered first * width + second."""
    numbers = ", ".join(str(i * width + j) for i, j in pairs)
    dealt = rows.selectExpr("codes", f"explode(array({numbers})) AS pair")
    dealt = dealt.selectExpr("pair", f"codes[pair div {width}] AS a", f"codes[pair % {width}] AS b")
    return dealt.groupBy("pair", "a", "b").agg(F.count(F.lit(1)).alias("n"))


def block_pair_counts(rows: DataFrame, codes: dict[int, set[int]], width: int) -> DataFrame:
    """The same for all pairs of columns of few values: rows are counted by pairs of blocks, and
    the combinations found are counted by pairs of columns."""
    found = blocks(codes)
    numbers = [" + ".join(f"pmod(codes[{i}], {base}L) * {unit}L" for i, (unit, base) in block.items()) for block in found]
    count = len(found)
    pairs = [(u, v) for v in range(count) for u in range(v + 1) if u < v or len(found[u]) > 1]
    whole = pair_counts(rows.selectExpr(f"array({', '.join(numbers)}) AS codes"), pairs, count).withColumnRenamed("pair", "blocks")
    members = [
        (u * count + v, i * width + j, *found[u][i], *found[v][j]) for u, v in pairs for i in found[u] for j in found[v] if u < v or i < j
    ]
    fields = [T.StructField(c, T.LongType()) for c in ("blocks", "pair", "unit_a", "base_a", "unit_b", "base_b")]
    each = whole.join(F.broadcast(literal_rows(rows.sparkSession, members, T.StructType(fields))), "blocks")
    digits = each.selectExpr("CAST(pair AS INT) AS pair", "a div unit_a % base_a AS a", "b div unit_b % base_b AS b", "n")
    return digits.groupBy("pair", "a", "b").agg(F.sum("n").alias("n"))


def pair_gains(counts: DataFrame, width: int) -> DataFrame:
    """pair, gain: for each value of a determinant its most frequent partner's rows but one, added
    up. ``pair`` is determinant * width + dependent; partners that occur once gain nothing."""
    flipped = f"CAST(pair % {width} * {width} + pair div {width} AS INT)"
    sides = counts.where("n > 1").selectExpr("n", f"inline(array(struct(pair, a AS value), struct({flipped} AS pair, b AS value)))")
    return sides.groupBy("pair", "value").agg(F.max("n").alias("most")).groupBy("pair").agg(F.sum(F.col("most") - 1).alias("gain"))


def dependencies(df: DataFrame) -> DataFrame:
    """determinant, dependent, exceptions, exception_pct, shared_rows for every ordered pair of
    columns: the fewest rows to leave out so that the first determines the second, and the rows
    whose determinant occurs more than once. Null is a value like any other.

    Every value of a determinant keeps at least one row, and more only if a pair of values occurs
    more than once. So a column of mostly unique values is paired only in the rows whose value recurs.
    """
    width, rows = len(df.columns), value_codes(df)
    single = rows.selectExpr("codes", "more", f"explode(sequence(0, {width - 1})) AS i").selectExpr("i", "codes[i] AS code", "more[i] AS more")
    values = single.groupBy("i", "code", "more").agg(F.count(F.lit(1)).alias("n"))
    values = stored_once(values.drop("more"), "column-values")
    shared = F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("shared")
    totals = {r.i: r for r in values.groupBy("i").agg(F.count(F.lit(1)).alias("found"), F.sum("n").alias("n"), shared).collect()}
    sparse = [i for i, r in totals.items() if 2 * r.shared < r.n]
    few: dict[int, set[int]] = {i: set() for i, r in totals.items() if i not in sparse and r.found <= COMBINED // 2}
    many = [i for i in totals if i not in sparse and i not in few]
    if few:
        for r in values.where(F.col("i").isin(*few)).select("i", "code").collect():  # at most half of COMBINED a column
            few[r.i].add(r.code)
    parts = [block_pair_counts(rows, few, width)] if len(few) > 1 else []
    if pairs := [(i, j) for k, i in enumerate(many) for j in [*few, *many[k + 1 :]]]:
        parts.append(pair_counts(rows, pairs, width))
    for k, i in enumerate(sparse):
        pairs = [(i, j) for j in [*few, *many, *sparse[k + 1 :]]]
        if totals[i].shared and pairs:
            again = values.where(f"i = {i} AND n > 1").select("code")
            some = rows.select("codes", F.col("codes")[i].alias("code")).join(again, "code", "left_semi")
            parts.append(pair_counts(some, pairs, width))
    labels = [
        (df.columns[i], df.columns[j], i * width + j, *((totals[i].n, totals[i].n - totals[i].found, totals[i].shared) if totals else (0, 0, 0)))
        for i in range(width)
        for j in range(width)
        if i != j
    ]
    texts, longs = ("determinant", "dependent"), ("pair", "n", "most", "shared_rows")
    fields = [T.StructField(c, T.StringType()) for c in texts] + [T.StructField(c, T.LongType()) for c in longs]
    named = literal_rows(df.sparkSession, labels, T.StructType(fields))
    gains = pair_gains(union_all(parts), width) if parts else df.sparkSession.createDataFrame([], "pair int, gain bigint")
    exceptions = F.col("most") - F.coalesce("gain", F.lit(0).cast("bigint"))
    return named.join(gains, "pair", "left").select(
        "determinant", "dependent", exceptions.alias("exceptions"), percent(exceptions, F.col("n")).alias("exception_pct"), "shared_rows"
    )
