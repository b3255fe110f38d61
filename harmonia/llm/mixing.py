"""Mix sources, languages and topics to target weights by iterative proportional fitting.

Documents are counted into cells of source, language and topic by their bytes. Raking scales
the cells to the target share of each source, then of each language and topic, and again,
until all three hold. The ratio of a cell's scaled weight to its own is the number of copies of
each of its documents: the whole part for certain, and one more with the chance of the rest,
decided by a hash of the document's key, so a run gives the same documents again.

A cell's ratio is one factor of its source times one of its language and topic. So there can be
any number of sources: each round computes their factors where their cells lie, and only sums
by language and topic, which are few, come together. Where targets contradict each other, as
for a language that a single source has, the sources' targets hold.

A null source, language or topic is a group of its own; null and empty texts weigh one byte.
An empty table stays empty. Repeated rows share their fate.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from harmonia.llm.shared import map_rows, stored

MARGINS = ("source", "lang", "topic")


def occurrences(text: Column, part: str) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(part), F.lit("")))


def text_bytes(text: Column) -> Column:
    """Bytes of a text, at least one. They follow its tokens in every language, also in those
    that put no spaces between words."""
    return F.greatest(F.octet_length(F.coalesce(text, F.lit(""))), F.lit(1)).cast("long")


def text_topic(text: Column) -> Column:
    """A coarse subject from what a text is made of: ``markup`` (one byte in fifty is one of
    < = # {), ``notes`` (lines of under 100 bytes) or ``prose``. Callers with topics of their
    own pass them instead."""
    text = F.coalesce(text, F.lit(""))
    marks = sum((occurrences(text, c) for c in "<=#{"), F.lit(0))
    size = F.octet_length(text)
    return F.when(marks * 50 > size, "markup").when(size < (occurrences(text, "\n") + 1) * 100, "notes").otherwise("prose")


def rake(weights: np.ndarray, targets: list[np.ndarray], rounds: int = 200, close: float = 1e-9) -> np.ndarray:
    """Scale a table of weights until its margins have the target shares. Targets of groups
    without weight are shared out among the others; if no group with weight has a target,
    nothing is left."""
    out = weights / weights.sum()
    for _ in range(rounds):
        before = out
        for axis, target in enumerate(targets):
            others = tuple(i for i in range(out.ndim) if i != axis)
            now = out.sum(others)
            wanted = np.where(now > 0, target, 0)
            if not wanted.any():
                return np.zeros_like(out)
            factor = np.divide(wanted / wanted.sum(), now, out=np.zeros_like(now), where=now > 0)
            out = out * factor.reshape([-1 if i == axis else 1 for i in range(out.ndim)])
        if np.abs(out - before).max() < close:
            break
    return out


def source_factor(wanted: float, cells: list[dict], factors: dict[tuple[str, str], float]) -> float:
    """What brings a source with these cells to its wanted weight; 0 if none of them is left."""
    now = sum(c["n_bytes"] * factors[c["lang"], c["topic"]] for c in cells)
    return wanted / now if now > 0 else 0.0


def scaled_sums(sources: DataFrame, factors: dict[tuple[str, str], float]) -> dict[tuple[str, str], float]:
    """Weight of each language and topic after every source is scaled to its target."""

    def work(rows):
        sums = defaultdict(float)
        for wanted, cells in zip(rows["wanted"], rows["cells"]):
            factor = source_factor(wanted, cells, factors)
            for c in cells:
                sums[c["lang"], c["topic"]] += factor * c["n_bytes"] * factors[c["lang"], c["topic"]]
        return {"lang": [k[0] for k in sums], "topic": [k[1] for k in sums], "weight": list(sums.values())}

    parts = map_rows(sources.select("wanted", "cells"), lambda: work, "lang string, topic string, weight double")
    return {(r.lang, r.topic): r.weight for r in parts.groupBy("lang", "topic").agg(F.sum("weight").alias("weight")).collect()}


def fit_factors(
    sources: DataFrame, smoothing: float, targets: dict[str, dict[str, float]], rounds: int = 100, close: float = 1e-7
) -> dict[tuple[str, str], float]:
    """The factor of every language and topic with which all targets hold."""
    cells = sources.select(F.explode("cells").alias("c")).groupBy("c.lang", "c.topic").agg(F.sum("c.n_bytes").alias("n_bytes")).collect()
    names = [sorted({c[m] for c in cells}) for m in ("lang", "topic")]
    at = tuple(np.array([own.index(c[m]) for c in cells], int) for own, m in zip(names, ("lang", "topic")))
    own = np.zeros([len(n) for n in names])
    own[at] = [c["n_bytes"] for c in cells]
    wanted = [
        np.array([targets[m].get(n, 0.0) for n in names[axis]]) if m in targets else own.sum(1 - axis) ** smoothing
        for axis, m in enumerate(("lang", "topic"))
    ]
    keys = [(c["lang"], c["topic"]) for c in cells]
    factors, before = np.ones(len(keys)), np.zeros(len(keys))
    for _ in range(rounds if keys else 0):
        sums = scaled_sums(sources, dict(zip(keys, factors.tolist())))
        now = np.array([sums[k] for k in keys])
        if not now.any():
            break
        now /= now.sum()
        grid = np.zeros_like(own)
        grid[at] = now
        raked = rake(grid, wanted)[at]
        if not raked.any():
            return dict.fromkeys(keys, 0.0)
        if min(np.abs(raked - now).max(), np.abs(before - now).max()) < close:
            break
        factors *= np.divide(raked, now, out=np.zeros_like(now), where=now > 0)
        factors, before = factors / factors.max(), now
    return dict(zip(keys, factors.tolist()))


def mix_documents(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    topic: Column | None = None,
    smoothing: float = 0.5,
    targets: dict[str, dict[str, float]] | None = None,
    keep: float = 0.5,
) -> DataFrame:
    """All documents with all their columns and a struct ``mix`` of source, lang, topic, n_bytes,
    rate (the copies to expect), copies (how often the mix holds the document) and kept (whether
    it does at all).

    The rates together give a share ``keep`` of all bytes. A rate above one repeats documents,
    so small groups reach their targets too.

    ``targets`` states shares by the names of a margin (source, lang, topic); a group without a
    stated target is dropped. In a margin without stated targets, a group's share is its share of
    bytes to the power ``smoothing``, which lifts small groups.
    """
    n_bytes, topics, targets = text_bytes(F.col(text)), text_topic(F.col(text)) if topic is None else topic, targets or {}
    named = {m: F.coalesce(c.cast("string"), F.lit("none")) for m, c in zip(MARGINS, (F.col("source"), F.col("lang"), topics))}
    cells = documents.groupBy(*[c.alias(m) for m, c in named.items()]).agg(F.sum(n_bytes).alias("n_bytes"))
    sources = cells.groupBy("source").agg(F.sum("n_bytes").alias("n_bytes"), F.collect_list(F.struct("lang", "topic", "n_bytes")).alias("cells"))
    if "source" in targets:
        stated = documents.sparkSession.createDataFrame([(n, float(t)) for n, t in targets["source"].items()], "source string, wanted double")
        sources = sources.join(stated, "source", "left").fillna(0.0, "wanted")
    else:
        sources = sources.withColumn("wanted", F.pow("n_bytes", F.lit(smoothing)))
    sources = stored(sources, "sources")
    factors = fit_factors(sources, smoothing, targets)

    def scale(rows):
        found = [source_factor(w, c, factors) for w, c in zip(rows["wanted"], rows["cells"])]
        return {"_source": rows["source"], "_scale": found, "held": [w if f else 0.0 for w, f in zip(rows["wanted"], found)], "n_bytes": rows["n_bytes"]}

    scales = stored(map_rows(sources, lambda: scale, "_source string, _scale double, held double, n_bytes long"), "scales")
    total, held = scales.agg(F.sum("n_bytes"), F.sum("held")).first()
    unit = keep * total / held if held else 0.0
    table = documents.sparkSession.createDataFrame([(*k, f * unit) for k, f in factors.items()], "_lang string, _topic string, _factor double")
    keyed = documents.withColumns({f"_key_{m}": c for m, c in named.items()} | {"_bytes": n_bytes})
    rated = (
        keyed.join(scales.select("_source", "_scale"), F.col("_key_source") == F.col("_source"), "left")
        .join(F.broadcast(table), (F.col("_key_lang") == F.col("_lang")) & (F.col("_key_topic") == F.col("_topic")), "left")
        .withColumn("_rate", F.col("_scale") * F.col("_factor"))
    )
    chance = F.pmod(F.xxhash64(F.lit("mix"), F.col(key)), F.lit(1 << 30)) / (1 << 30)
    copies = (F.floor("_rate") + (chance < F.col("_rate") - F.floor("_rate")).cast("long")).alias("copies")
    mix = F.struct(*[F.col(f"_key_{m}").alias(m) for m in MARGINS], F.col("_bytes").alias("n_bytes"), F.col("_rate").alias("rate"), copies, (copies > 0).alias("kept"))
    return rated.select(*documents.columns, mix.alias("mix"))
