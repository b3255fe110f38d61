"""Phrases that occurred before, located by Aho-Corasick automata.

1. Recurring phrases are confirmed first. Texts that may hold any (see ``repeats``) are dealt
   into shards of about ``SHARD_WORDS`` words. Each phrase counts its occurrences, once per
   shard and then over all shards, and knows its very first one.
2. Every shard compiles automata of the recurring phrases in its own texts and streams these
   texts through them, which gives every occurrence. An automaton thus never outgrows its
   shard, and each text meets one shard only, however many phrases the corpus repeats.

An automaton reads one letter per word, the first byte of the word's hash. A match is
confirmed by the 64-bit hash of the whole phrase.
"""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from harmonia.llm.repeats import CUT, Units, gram_hashes, per_text, without_repeats, without_units
from harmonia.llm.shared import stored, unpacked

PHRASE_WORDS, NAME_WORDS = 20, 6
SHARD_WORDS = 100_000
AUTOMATON_PHRASES = 200_000  # about 100 MB
END = chr(256)


def shard_of(id: str, shards: int) -> Column:
    return F.pmod(F.xxhash64(id), F.lit(shards))


def recurring_phrases(candidates: DataFrame, shards: int, length: int, gram: int) -> DataFrame:
    """(shard, id, start, stays): where each phrase that occurs more than once begins first in
    every shard that holds it, and whether that is its first occurrence of all."""

    def work(row):
        units = Units(unpacked(row["packed"]), True)
        at = units.windows(length, gram, row["chosen"])
        phrases = gram_hashes(units.values, length)[at].view(np.int64)
        return {"shard": np.full(len(at), row["shard"]), "id": np.full(len(at), row["id"]), "start": at.astype(np.int32), "phrase": phrases}

    found = per_text(candidates, "shard long, id long, start int, phrase long", work)
    local = found.groupBy("phrase", "shard").agg(F.min(F.struct("id", "start")).alias("at"), F.count("*").alias("n"))
    everywhere = Window.partitionBy("phrase")
    counted = local.select("at", F.sum("n").over(everywhere).alias("n"), F.min("at").over(everywhere).alias("first"))
    return counted.where("n > 1").select(shard_of("at.id", shards).alias("shard"), "at.id", "at.start", (F.col("at") == F.col("first")).alias("stays"))


def occurrences(text: str, phrases: list[str]) -> np.ndarray:
    """Where any of the phrases begins in the text."""
    found = [np.zeros(0, np.int64)]
    for first in range(0, len(phrases), AUTOMATON_PHRASES):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for phrase in phrases[first : first + AUTOMATON_PHRASES]:
            automaton.add_word(phrase)
        automaton.make_automaton()
        found.append(np.fromiter((end - size + 1 for end, size in automaton.iter(text)), np.int64))
    return np.concatenate(found)


def repeats_in_shard(line: str, hashes: np.ndarray, known: np.ndarray, length: int) -> np.ndarray:
    """Every place in ``line`` where one of the phrases that begin at ``known`` begins.

    Phrases follow one another closely, so the automata hold blocks of half their length: the
    first whole block of each. A match stands for all phrases that may begin up to a block ahead.
    """
    block = max(1, length // 2)
    starts = np.unique(-(-known // block) * block)
    found = occurrences(line, sorted({line[s : s + block] for s in starts.tolist()}))
    near = np.zeros(len(line) + 1, np.int64)
    np.add.at(near, np.maximum(found - block + 1, 0), 1)
    np.subtract.at(near, found + 1, 1)
    places = np.flatnonzero(np.cumsum(near)[:-1])
    return places[np.isin(hashes[places], hashes[known])]


def phrase_cuts(candidates: DataFrame, total: int, length: int, gram: int) -> DataFrame:
    """``CUT`` of every candidate text: all recurring phrases go but their first occurrences."""
    shards = total // SHARD_WORDS + 1
    texts = stored(candidates.withColumn("shard", shard_of("id", shards)), "shards")
    arrow = to_arrow_schema(StructType.fromDDL(CUT))

    def cut(texts: pa.Table, recurring: pa.Table) -> pa.Table:
        ids = texts["id"].to_numpy()
        units = [Units(unpacked(t), True) for t in texts["packed"].to_pylist()]
        # All texts in one line, each followed by a letter that no word has.
        ends = np.cumsum([len(u) + 1 for u in units])
        begins = np.append(0, ends[:-1])
        line = "".join((u.values >> np.uint64(56)).astype(np.uint8).tobytes().decode("latin-1") + END for u in units)
        hashes = np.zeros(len(line), np.uint64)
        for own, begin in zip(units, begins):
            phrases = gram_hashes(own.values, length)
            hashes[begin : begin + len(phrases)] = phrases
        order = np.argsort(ids)
        known = begins[order[np.searchsorted(ids, recurring["id"].to_numpy(), sorter=order)]] + recurring["start"].to_numpy()
        again = np.setdiff1d(repeats_in_shard(line, hashes, known, length), known[recurring["stays"].to_numpy()])
        out = {"id": ids, "removed": [], "kept_sha256": []}
        for own, begin, end in zip(units, begins, ends):
            starts = again[np.searchsorted(again, begin) : np.searchsorted(again, end)] - begin
            for name, value in without_units(own, starts, length).items():
                out[name] += value
        return pa.table(out, schema=arrow)

    recurring = recurring_phrases(texts, shards, length, gram)
    return texts.select("shard", "id", "packed").groupBy("shard").cogroup(recurring.groupBy("shard")).applyInArrow(cut, CUT)


def without_repeated_phrases(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = PHRASE_WORDS) -> DataFrame:
    """Remove every word inside ``length`` consecutive words that also start earlier: in a text
    of a smaller key, or further ahead in the same text.

    Null and wordless texts have no words; phrases never cross texts. Returns the columns of
    ``repeats.without_repeats``.
    """
    own = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    gram = min(NAME_WORDS, length)
    cuts = lambda candidates, total: phrase_cuts(candidates, total, length, gram)
    return without_repeats(own, True, length, gram, cuts, False).withColumnRenamed("id", key)
