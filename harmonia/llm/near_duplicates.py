"""Near-duplicate documents by MinHash with tensored banding, confirmed on full shingle sets.

A document is the set of its distinct word shingles. Two small collections of half keys are
made from minhashes; every pair of a half key from the one and a half key from the other is a
table key. ``halves`` squared tables thus cost only ``2 * halves`` half keys, about the square
root of the minhashes that separate tables would need.

* Documents with equal shingle sets are one class, represented by its smallest key.
* Classes that share a table key form families; a family is found by linking each class to
  the smallest of its table, never by listing pairs.
* Within a family the full sets are compared, and classes at or above the similarity are
  linked. A large family may be a loose chain of texts that share little, as boilerplate makes
  them; there, only classes of one table key are compared, if that is less work.
* Groups with many shingles are cut into blocks, and each pair of blocks is a task of its own.
  A task returns a spanning forest of its links, not all of them.
* Components of these links are the groups; the smallest key of each is kept.

Texts without words have no shingles and are linked with nothing. Texts of fewer words than a
shingle count as one shingle. Null texts are like empty ones. Keys identify documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.llm.shared import UPPER_BYTES, mixed, packed, stored, unpacked, with_leaders

CHUNK = 1 << 19  # bytes of text that numpy handles at once
ROWS = 500  # texts that Python holds at once; an Arrow batch may have many more
BASE = 0x9E3779B97F4A7C15
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
BYTE_VALUES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """1, base, base squared ...; a process keeps the longest row up to a few million."""
    row = POWERS.get(base)
    if row is None or len(row) < n:
        row = np.full(max(n, 1 << 16), base, np.uint64)
        row[0] = 1
        np.multiply.accumulate(row, out=row)
        if n <= 8 * CHUNK:
            POWERS[base] = row
    return row[:n]


def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``ROWS``."""
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def chunks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``CHUNK`` bytes; a longer text is alone in its range."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text or "") > CHUNK:
            yield start, i
            start, size = i, 0
        size += len(text or "")
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, A to Z read as lower case, and each text's word count."""
    data = [(t or "").encode().translate(UPPER_BYTES) for t in texts]
    raw = np.frombuffer(b" ".join(data) + b" ", np.uint8)
    inside = ~SPACE[raw]
    edges = np.diff(np.concatenate([[0], inside.view(np.int8)]))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    sums = np.zeros(len(raw) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[raw] * powers(BASE, len(raw)), out=sums[1:])
    back = powers(pow(BASE, -1, 1 << 64), len(raw))
    hashes = mixed((sums[ends] - sums[starts]) * back[starts])
    bounds = np.cumsum([0] + [len(d) + 1 for d in data])
    return hashes, np.diff(np.searchsorted(starts, bounds))


def shingle_sets(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, one text after another, and their counts."""
    words, counts = word_hashes(texts)
    total = np.zeros(len(words), np.uint64)
    owner = np.repeat(np.arange(len(texts)), counts)
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    width = np.minimum(counts, size)[owner]
    for i in range(size):
        ahead = np.zeros(len(words), np.uint64)
        ahead[: len(words) - i] = words[i:]
        total = mixed(total * np.uint64(BASE) + np.where(i < width, ahead, np.uint64(i)))
    whole = place + width <= counts[owner]
    owner, total = owner[whole], total[whole]
    order = np.lexsort((total, owner))
    owner, total = owner[order], total[order]
    new = np.ones(len(total), bool)
    new[1:] = (total[1:] != total[:-1]) | (owner[1:] != owner[:-1])
    return total[new], np.bincount(owner[new], minlength=len(texts))


def signatures(documents: DataFrame, key: str, text: str, size: int, halves: int, rows: int) -> DataFrame:
    """(id, n, set_a, set_b, halves) per document: the size of its shingle set, a fingerprint
    of the whole set, and its half keys, each made from ``rows`` minhashes."""
    seeds = np.random.default_rng(5).integers(1, 1 << 63, (2, 2 * halves * rows), dtype=np.uint64)

    def part(texts):
        values, counts = shingle_sets(texts, size)
        full = np.flatnonzero(counts)
        keys = np.zeros((len(texts), 2 * halves), np.uint64)
        marks = np.zeros((len(texts), 2), np.uint64)
        if len(full):
            first = (np.cumsum(counts) - counts)[full]
            for i in range(2 * halves):
                for j in range(i * rows, (i + 1) * rows):
                    least = np.minimum.reduceat((values ^ seeds[0, j]) * (seeds[1, j] | np.uint64(1)), first)
                    keys[full, i] = mixed(keys[full, i] * np.uint64(BASE) + least + np.uint64(i + 1))
            marks[full, 0] = np.add.reduceat(values, first)
            marks[full, 1] = np.add.reduceat(mixed(values ^ seeds[0, 0]), first)
        return counts, marks.view(np.int64), keys.view(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            ids, texts = batch.column(0), batch.column(1).to_pylist()
            for start, end in chunks(texts):
                counts, marks, keys = part(texts[start:end])
                lists = pa.ListArray.from_arrays(np.arange(0, keys.size + 1, 2 * halves, dtype=np.int32), pa.array(keys.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(start, end - start), pa.array(counts), pa.array(marks[:, 0]), pa.array(marks[:, 1]), lists],
                    ["id", "n", "set_a", "set_b", "halves"],
                )

    return documents.select(F.col(key).cast("long").alias("id"), text).mapInArrow(run, "id long, n long, set_a long, set_b long, halves array<long>")


def shared_halves(classes: DataFrame, halves: int) -> DataFrame:
    """(id, u, v): the half keys of each class that others have too, by collection.

    A shared table key needs a shared half key from both collections, so half keys that occur
    once are dropped before the pairs are formed.
    """
    single = classes.select("id", F.posexplode("halves").alias("i", "half"))
    repeated = single.groupBy("half").agg(F.count("*").alias("c")).where("c > 1").select("half")
    return single.join(repeated, "half").groupBy("id").agg(
        F.collect_list(F.when(F.col("i") < halves, F.col("half"))).alias("u"), F.collect_list(F.when(F.col("i") >= halves, F.col("half"))).alias("v")
    )


def table_keys(shared: DataFrame) -> DataFrame:
    """One row per class and table key ``cell``, made from its half keys ``u`` and ``v``; other
    columns stay."""
    own = [c for c in shared.columns if c not in ("u", "v")]
    pairs = shared.select(*own, "v", F.explode("u").alias("u")).select(*own, "u", F.explode("v").alias("v"))
    return pairs.select(*own, F.xxhash64("u", "v").alias("cell"))


def candidate_links(tables: DataFrame) -> DataFrame:
    """(a, b): each class with the smallest class of every table key that it shares."""
    first = tables.groupBy("cell").agg(F.min("id").alias("b"), F.count("*").alias("c")).where("c > 1").select("cell", "b")
    return tables.join(first, "cell").where("id != b").select(F.col("id").alias("a"), "b").distinct()


def comparison_groups(families: DataFrame, shared: DataFrame, large: int) -> DataFrame:
    """(family, id, n): the groups of classes to compare, from ``families`` (id, component, n)
    and the half keys that they share (id, u, v).

    A family is one group, or each of its table keys is. Comparing a group costs its shingles
    times its classes, and copying a text is counted like comparing it with ``large`` others;
    the cheaper way is taken. Families of fewer classes than that cannot gain from a split.
    """
    cost = F.sum("n") * (F.count("*") + large)
    sized = families.groupBy("component").agg(F.count("*").alias("c"), cost.alias("whole")).where(F.col("c") >= large)
    # One row per class meets its family; table keys, up to ``halves`` squared of them, come after.
    members = table_keys(shared.join(families.join(sized.select("component"), "component", "left_semi"), "id"))
    keys = members.groupBy("component", "cell").agg(F.count("*").alias("c"), cost.alias("cost")).where("c > 1")
    loose = keys.groupBy("component").agg(F.sum("cost").alias("split")).join(sized, "component").where("split < whole").select("component")
    loose = stored(loose, "loose")
    split = members.join(keys.join(loose, "component", "left_semi").select("cell"), "cell")
    return families.join(loose, "component", "left_anti").select(F.col("component").alias("family"), "id", "n").unionAll(
        split.select(F.col("cell").alias("family"), "id", "n")
    )


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every node in ``links`` (a, b): the smallest node it can reach.

    Nodes are hung below the smallest neighbour, alternately from above and from below, until
    all links lead straight to the smallest node of their component.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "links")
    state = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    before = state(links)
    while before[0]:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b").distinct()
        large = stored(large, "links")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        lower = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(lower.unionAll(least.select("a", F.col("m").alias("b"))).distinct(), "links")
        after = state(links)
        if after == before:
            break
        before = after
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionAll(links.select("b", "b").distinct())


def forest(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets with 100 * intersection >= percent * union, as few as do."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sets = ids[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
    first = np.cumsum(sizes) - sizes
    group, links = np.arange(len(ids)), []
    marked = np.zeros(flat.max() + 1, np.int64)
    for a in range(len(ids) - 1):
        # Only sets up to 100 / percent times as large can be similar enough.
        end = np.searchsorted(sizes, sizes[a] * 100 // percent, "right")
        if end <= a + 1 or (group[a + 1 : end] == group[a]).all():
            continue
        own = flat[first[a] : first[a] + sizes[a]]
        marked[own] = 1
        stop = first[end - 1] + sizes[end - 1]
        common = np.add.reduceat(marked[flat[first[a + 1] : stop]], first[a + 1 : end] - first[a + 1])
        marked[own] = 0
        alike = a + 1 + np.flatnonzero(100 * common >= percent * (sizes[a] + sizes[a + 1 : end] - common))
        for b in alike:
            if group[b] != group[a]:
                links.append((int(ids[a]), int(ids[b])))
                group[group == group[b]] = group[a]
    return links


def confirmed_links(groups: DataFrame, documents: DataFrame, key: str, text: str, size: int, percent: int, block: int) -> DataFrame:
    """(a, b): links between classes of one group (family, id, n) whose full sets are similar enough."""

    def sets_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            texts = [unpacked(t) for t in batch.column("packed").to_pylist()]
            for start, end in chunks(texts):
                values, counts = shingle_sets(texts[start:end], size)
                parts = np.split(values, np.cumsum(counts)[:-1])
                own = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays(
                    [own.column("family"), own.column("id"), own.column("i"), own.column("j"), pa.array([p.tobytes() for p in parts], pa.binary())],
                    ["family", "id", "i", "j", "shingles"],
                )

    def compare(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
        links = forest(group["id"].to_numpy(), sets, percent)
        return pa.table({"a": pa.array([a for a, _ in links], pa.int64()), "b": pa.array([b for _, b in links], pa.int64())})

    blocks = groups.groupBy("family").agg(F.ceil(F.sum("n") / block).cast("int").alias("blocks"))
    own = F.pmod(F.hash("id"), F.col("blocks"))
    placed = groups.join(blocks, "family").select("family", "id", "blocks", own.alias("own"))
    # Texts meet the keys in a shuffle whatever their number: one plan for every size.
    texts = packed(documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))).join(placed.hint("merge"), "id")
    # A block meets every other block of its group once; a group of one block is one task.
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: (x != F.col("own")) | (F.col("blocks") == 1))
    spread = texts.withColumn("other", F.explode(others)).select(
        "family", "id", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "packed"
    )
    sets = spread.mapInArrow(sets_of, "family long, id long, i int, j int, shingles binary")
    return sets.groupBy("family", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle: int = 5,
    percent: int = 80,
    halves: int = 14,
    rows: int = 4,
    block: int = 2_000_000,
    large: int = 100,
) -> DataFrame:
    """(key, n_shingles, component_id, kept) for every document.

    With 14 half keys of four minhashes on each side, a pair at 80 percent similarity shares no
    table in 5 of 4,000 cases, one at 85 percent in 7 of 100,000. ``block`` bounds the
    shingles that one side of a comparison task holds. ``large`` is explained at
    ``comparison_groups``.
    """
    signed = stored(signatures(documents, key, text, shingle, halves, rows), "signatures")
    full = signed.where("n > 0")
    classes = with_leaders(full, ["n", "set_a", "set_b"]).withColumnRenamed("leader", "class")
    classes = stored(classes.select("id", "class", "n", F.when(F.col("id") == F.col("class"), F.col("halves")).alias("halves")), "classes")
    leaders = classes.where("id = class")
    shared = stored(shared_halves(leaders, halves), "halves")
    families = stored(components(candidate_links(table_keys(shared))).join(leaders.select("id", "n"), "id"), "families")
    groups = stored(comparison_groups(families, shared, large), "groups")
    alike = components(confirmed_links(groups, documents, key, text, shingle, percent, block))
    found = classes.select("id", "class").join(alike.select(F.col("id").alias("class"), "component"), "class", "left")
    result = signed.select("id", "n").join(found.select("id", F.coalesce("component", "class").alias("component")), "id", "left")
    component = F.coalesce("component", "id")
    return result.select(
        F.col("id").alias(key), F.col("n").alias("n_shingles"), component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def without_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", **settings) -> DataFrame:
    """One document of each group, with all its columns, and all documents without a group."""
    dropped = near_duplicates(documents, key, text, **settings).where("NOT kept").select(key)
    return documents.join(dropped, key, "left_anti").select(documents.columns)
