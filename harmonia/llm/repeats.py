"""Passages that occur more than once: repeated bytes, and what repeated phrases share with them.

The question is which windows of ``length`` units (bytes, or words in ``phrases``) occur more
than once anywhere. Listing all windows would multiply the input, so buckets are refined step by step,
and only what shares a bucket with something else goes on:

1. Every window is named by the smallest hash of the shorter grams inside it. Equal windows
   have equal names, and neighbouring windows mostly share theirs, so a text has few names.
2. Windows whose name occurs once are unique. The texts of the others are read again.
3. The remaining windows are told apart by all their units. For bytes, buckets are refined by
   the buckets of later offsets: two names of strings side by side name one of double length,
   and each refinement starts from the names of the one before. Buckets that hold one place
   are settled and refined no further; the rows that say "this one stays" are all that returns
   to the texts.

Equal texts are one class: only its smallest key goes through these steps.

Names are 64-bit hashes; only counts, smallest positions and names are shuffled, combined
within tasks first, so that a passage in a third of all texts is no burden to one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from harmonia.llm.near_duplicates import BASE, BYTE_VALUES, SPACE, powers
from harmonia.llm.shared import mixed, packed, stored, unpacked, with_leaders

INVERSE = pow(BASE, -1, 1 << 64)
BYTE_LENGTH, BYTE_GRAM, BYTE_CORE = 400, 160, 369
CUT = "id long, removed array<struct<start:long,end:long>>, kept_sha256 string"


def gram_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive values."""
    n = len(values)
    if n < size:
        return np.zeros(0, np.uint64)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * powers(BASE, n), out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * powers(INVERSE, n)[: n - size + 1])


def window_minima(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values, from running minima within blocks."""
    n = len(values)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = values
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


class Units:
    """The units of one text: its bytes, or the words between white space."""

    def __init__(self, text: str | None, words: bool):
        self.raw = np.frombuffer((text or "").encode(), np.uint8)
        values = BYTE_VALUES[self.raw]
        if words:
            edges = np.diff(np.concatenate([[0], (~SPACE[self.raw]).view(np.int8), [0]]))
            self.starts, self.ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
            n = len(self.raw)
            sums = np.zeros(n + 1, np.uint64)
            np.cumsum(values * powers(BASE, n), out=sums[1:])
            values = mixed((sums[self.ends] - sums[self.starts]) * powers(INVERSE, n + 1)[self.starts])
        self.words, self.values = words, values

    def __len__(self) -> int:
        return len(self.values)

    def left_over(self, removed: np.ndarray | None = None) -> bytes:
        """The units that are not removed; words are joined by one space."""
        if not self.words:
            return (self.raw if removed is None else self.raw[~removed]).tobytes()
        if removed is None:
            removed = np.zeros(len(self), bool)
        raw = self.raw.tobytes()
        return b" ".join(raw[s:e] for s, e in zip(self.starts[~removed].tolist(), self.ends[~removed].tolist()))

    def names(self, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
        """Names of the windows of ``length`` units, and the first window of each.

        Where a text repeats itself so closely that equal windows follow one another under one
        name, the name comes once more at the end, so that it counts as repeated.
        """
        if len(self) < length:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        grams = gram_hashes(self.values, gram)
        least = window_minima(grams, length - gram + 1)
        first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
        # The name's gram is left behind within its windows, so it must come again in them.
        behind = grams[: len(least)] == least
        behind[np.append(first[1:], len(least)) - 1] = False
        again = np.add.reduceat(behind.astype(np.int64), first) > 0
        return np.concatenate([least[first], least[first[again]]]), first

    def windows(self, length: int, gram: int, chosen: list[int]) -> np.ndarray:
        """Starts of the windows whose names are the ``chosen`` ones, counted from 0."""
        _, first = self.names(length, gram)
        ends = np.append(first[1:], len(self) - length + 1)
        chosen = np.unique(np.array(chosen, np.int64))
        chosen = chosen[chosen < len(first)]
        sizes = ends[chosen] - first[chosen]
        return np.arange(sizes.sum()) + np.repeat(first[chosen] - (np.cumsum(sizes) - sizes), sizes)


def per_text(df: DataFrame, schema: str, work: Callable[[dict], dict[str, np.ndarray | list]]) -> DataFrame:
    """Run ``work`` on every row; it returns columns of any equal length."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, size = [], 0
            for row in range(batch.num_rows):
                parts.append(work({n: batch.column(i)[row].as_py() for i, n in enumerate(batch.schema.names)}))
                size += len(next(iter(parts[-1].values())))
                if size > 50_000 or row == batch.num_rows - 1:
                    columns = {}
                    for name in parts[0]:
                        own = [p[name] for p in parts]
                        columns[name] = np.concatenate(own) if isinstance(own[0], np.ndarray) else [x for o in own for x in o]
                    yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in arrow], schema=arrow)
                    parts, size = [], 0

    return df.mapInArrow(run, schema)


def described(documents: DataFrame, words: bool, length: int, gram: int) -> DataFrame:
    """(id, n, same_a, same_b, whole_sha256, names): each text's units, a fingerprint of them
    all, and the names of its windows."""

    def work(row):
        units = Units(row["text"], words)
        whole = units.left_over()
        same = xxhash.xxh3_128_intdigest(whole)
        return {
            "id": [row["id"]],
            "n": [len(units)],
            "same_a": [(same >> 64) - (1 << 63)],
            "same_b": [(same & ((1 << 64) - 1)) - (1 << 63)],
            "whole_sha256": [hashlib.sha256(whole).hexdigest()],
            "names": [units.names(length, gram)[0].view(np.int64)],
        }

    return per_text(documents, "id long, n long, same_a long, same_b long, whole_sha256 string, names array<long>", work)


def shared_names(leaders: DataFrame) -> DataFrame:
    """(id, chosen): for each text, which of its names occur elsewhere or again."""
    names = leaders.select("id", F.posexplode("names").alias("i", "name"))
    repeated = names.groupBy("name").agg(F.count("*").alias("c")).where("c > 1").select("name")
    return names.join(repeated, "name").groupBy("id").agg(F.collect_list("i").alias("chosen"))


def refined(buckets: np.ndarray, ahead: int) -> np.ndarray:
    """Split buckets by the bucket found ``ahead`` units later: names of strings that much longer."""
    known = max(0, len(buckets) - ahead)
    return mixed(buckets[:known] * np.uint64(BASE) + buckets[ahead : ahead + known])


def string_buckets(values: np.ndarray, gram: int, size: int) -> tuple[np.ndarray, int]:
    """Buckets of the longest strings that ``size`` is at most twice as long as, and that length.

    They begin as buckets of ``gram`` units. Every refinement reuses the names of the one before,
    so the length doubles each time.
    """
    buckets = gram_hashes(values, gram)
    while 2 * gram < size:
        buckets, gram = refined(buckets, gram), 2 * gram
    return buckets, gram


def runs(chosen: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last index of each row of neighbouring windows with the same ``place``."""
    new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (chosen[1:] != chosen[:-1] + 1)]))
    return new, np.append(new[1:], len(chosen)) - 1


def unique_strings(candidates: DataFrame, length: int, gram: int, core: int) -> DataFrame:
    """(id, start, end): ranges of windows whose bytes occur nowhere else.

    Windows are bucketed by a string of ``core`` bytes inside them. A piece is a row of
    neighbouring windows around the same core; its first and its last window cover it, so their
    buckets tell whether two pieces are equal. A bucket with a single piece is settled. Only the
    windows of buckets with different pieces are refined once more, by the pair of buckets at
    their start and further ahead.
    """

    def pieces_of(row):
        units = Units(unpacked(row["packed"]), False)
        at = units.windows(length, gram, row["chosen"])
        buckets, known = string_buckets(units.values, min(gram, core), core)
        cores = refined(buckets, core - known)
        whole = refined(cores, length - core)
        # The leftmost smallest core of each window: the smallest of a few dozen names.
        best, place = cores[at], at.copy()
        for ahead in range(1, length - core + 1):
            other = cores[at + ahead]
            less = other < best
            best[less], place[less] = other[less], at[less] + ahead
        new, last = runs(at, place)
        return {
            "id": np.full(len(new), row["id"]),
            "start": at[new].astype(np.int32),
            "end": at[last].astype(np.int32),
            "core": best[new].view(np.int64),
            "first": whole[at[new]].view(np.int64),
            "last": whole[at[last]].view(np.int64),
        }

    def windows_of(row):
        buckets, known = string_buckets(Units(unpacked(row["packed"]), False).values, gram, length)
        start, end = np.array(row["starts"], np.int64), np.array(row["ends"], np.int64)
        sizes = end - start + 1
        at = np.arange(sizes.sum()) + np.repeat(start - (np.cumsum(sizes) - sizes), sizes)
        return {
            "here": buckets[at].view(np.int64),
            "ahead": buckets[at + length - known].view(np.int64),
            "n": np.repeat(np.array(row["counts"], np.int64), sizes),
            "id": np.full(len(at), row["id"]),
            "start": at.astype(np.int32),
        }

    pieces = per_text(candidates, "id long, start int, end int, core long, first long, last long", pieces_of)
    kinds = pieces.groupBy("core", "first", "last", (F.col("end") - F.col("start")).alias("size"))
    alike = stored(kinds.agg(F.count("*").alias("n"), F.min(F.struct("id", "start", "end")).alias("at")), "pieces")
    # Both sides of the joins are stored, so that Spark can split a core that very many pieces share.
    shared_cores = stored(alike.groupBy("core").agg(F.count("*").alias("kinds")).where("kinds > 1").select("core"), "cores")
    lone = alike.where("n = 1").join(shared_cores, "core", "left_anti").select("at.*")
    unsettled = alike.join(shared_cores, "core", "left_semi").groupBy("at.id").agg(
        F.collect_list("at.start").alias("starts"), F.collect_list("at.end").alias("ends"), F.collect_list("n").alias("counts")
    )
    texts = candidates.select("id", "packed").join(unsettled.hint("merge"), "id")
    windows = per_text(texts, "here long, ahead long, n long, id long, start int", windows_of)
    single = windows.groupBy("here", "ahead").agg(F.sum("n").alias("n"), F.min(F.struct("id", "start")).alias("at")).where("n = 1")
    return lone.unionAll(single.select("at.id", "at.start", F.col("at.start").alias("end")))


def without_units(units: Units, starts: np.ndarray, length: int) -> dict:
    """What is left of a text without the windows of ``length`` units that begin at ``starts``."""
    cover = np.zeros(len(units) + 1, np.int64)
    cover[starts] = 1
    np.subtract.at(cover, starts + length, 1)
    removed = np.cumsum(cover)[:-1] > 0
    edges = np.diff(np.concatenate([[0], removed.view(np.int8), [0]]))
    spans = [{"start": int(s), "end": int(e)} for s, e in zip(np.flatnonzero(edges == 1), np.flatnonzero(edges == -1))]
    return {"removed": [spans], "kept_sha256": [hashlib.sha256(units.left_over(removed)).hexdigest()]}


def string_cuts(candidates: DataFrame, length: int, gram: int, core: int) -> DataFrame:
    """``CUT`` of every candidate text: all windows go but those that occur nowhere else."""
    stays = unique_strings(candidates, length, gram, core)
    marks = stays.groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("end").alias("ends"))

    def work(row):
        units = Units(unpacked(row["packed"]), False)
        repeated = np.zeros(len(units) + 1, np.int64)
        repeated[units.windows(length, gram, row["chosen"])] = 1
        stay = np.zeros(len(units) + 1, np.int64)
        if row["starts"]:
            np.add.at(stay, row["starts"], 1)
            np.add.at(stay, np.array(row["ends"]) + 1, -1)
        return {"id": [row["id"]]} | without_units(units, np.flatnonzero((repeated == 1) & (np.cumsum(stay) == 0)), length)

    return per_text(candidates.join(marks.hint("merge"), "id", "left"), CUT, work)


def without_repeats(documents: DataFrame, words: bool, length: int, gram: int, cuts: Callable[[DataFrame, int], DataFrame], all_copies: bool) -> DataFrame:
    """(id, n, n_removed, removed, kept_sha256) of every text; ``removed`` holds the removed
    runs of units as (start, end), end exclusive.

    ``cuts`` takes the texts that may hold repeated windows, (id, packed, chosen), and the
    number of units of all texts, and returns ``CUT``. Of equal texts, all are removed whole if
    ``all_copies``, else all but the one of the smallest key.
    """
    texts = stored(described(documents, words, length, gram), "described")
    same = ["n", "same_a", "same_b"]
    placed = stored(with_leaders(texts.select("id", *same, "whole_sha256"), same).drop("same_a", "same_b"), "placed")
    whole = placed.select(
        "id", "n", "whole_sha256", ((F.col("n") >= length) & (F.col("copies") > 1) & (F.lit(all_copies) | (F.col("id") != F.col("leader")))).alias("copy")
    )
    leaders = texts.join(placed.where("id != leader").select("id"), "id", "left_anti")
    chosen = stored(shared_names(leaders.where(F.size("names") > 0)), "names")
    long = documents.where(F.octet_length("text") >= length)
    cut = cuts(packed(long).join(chosen.hint("merge"), "id"), texts.agg(F.sum("n")).first()[0] or 0)
    everything = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.col("n").alias("end")))
    nothing = F.array().cast("array<struct<start:long,end:long>>")
    removed = F.when(F.col("copy"), everything).otherwise(F.coalesce("removed", nothing))
    return whole.join(cut, "id", "left").select(
        "id", "n",
        F.aggregate(removed, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"]).alias("n_removed"),
        removed.alias("removed"),
        F.when(F.col("copy"), F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "whole_sha256")).alias("kept_sha256"),
    )


def without_repeated_bytes(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = BYTE_LENGTH) -> DataFrame:
    """Remove every byte inside a ``length``-byte string that also starts anywhere else.

    Null and empty texts have no bytes; strings never cross texts. See ``without_repeats``.
    """
    own = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    gram, core = min(BYTE_GRAM, length), max(1, length - (BYTE_LENGTH - BYTE_CORE))
    cuts = lambda candidates, _: string_cuts(candidates, length, gram, core)
    return without_repeats(own, False, length, gram, cuts, True).withColumnRenamed("id", key)
