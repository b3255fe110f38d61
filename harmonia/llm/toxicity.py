"""Toxic spans and document scores from a linear-chain conditional random field.

Documents carry labels, their words do not. So word parts (whole words and their first four
to seven characters) that occur significantly more often in toxic than in other labelled
documents mark the tokens of toxic documents as toxic, all other tokens as clean, and the
field is fitted to these token labels. In a new text, forward-backward gives each marked
token the probability of being toxic in its context; these marginals add up to the
document's score, and tokens above one half give the offending offsets.

Null and empty texts, and texts without marked tokens, get the same low score. Null labels
are left out of fitting. Without both labels among the fitting rows, every score is the share
of toxic rows. Repeated rows are scored each on their own.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import defaultdict

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.llm.shared import map_rows

WORD = re.compile(r"\w+")
GAPS = 64  # after so many unmarked tokens, a chain has forgotten what came before


def parts(word: str) -> list[str]:
    """What is looked up about a word: itself and its beginnings."""
    return [f"={word}", *(word[:n] for n in (4, 5, 6, 7) if len(word) >= n)]


def marking_parts(texts: list[set[str]], toxic: list[int], least: float = 15.0) -> set[str]:
    """Word parts whose share of toxic documents is higher than chance allows (a likelihood
    ratio of ``least``). Documents whose words share their lowest and highest checksums, as
    copies mostly do, count once, so that a copied text does not make its words look toxic."""
    sums = [sorted(zlib.crc32(w.encode()) for w in words if len(w) > 4) or [i] for i, words in enumerate(texts)]
    family = [(own[0], own[-1]) for own in sums]
    n1, n0 = (len({f for f, t in zip(family, toxic) if t == value}) for value in (1, 0))
    seen = {1: defaultdict(set), 0: defaultdict(set)}
    for value in (1, 0):  # toxic documents first: only their parts can mark anything
        for words, f, t in zip(texts, family, toxic):
            if t == value:
                for part in {p for w in words for p in parts(w)}:
                    if value or len(seen[1].get(part, ())) >= 3:
                        seen[value][part].add(f)
    marks = set()
    for part, families in seen[1].items():
        k1, k0 = len(families), len(seen[0].get(part, ()))
        if k1 >= 3 and k1 * n0 > 3 * k0 * n1:
            ratio = 0.0
            for k, n in ((k1, n1), (k0, n0)):
                expected = n * (k0 + k1) / (n0 + n1)
                ratio += 2 * (k * math.log(k / expected) if k else 0)
                ratio += 2 * ((n - k) * math.log((n - k) / (n - expected)) if n > k else 0)
            if ratio >= least:
                marks.add(part)
    return marks


class Field:
    """A two-state chain. ``weights`` scores each marking part for the toxic state, ``bias``
    every token; ``steps[i, j]`` scores state j after state i. All messages are the ratio of
    the toxic to the clean state."""

    def __init__(self, marks: set[str]):
        self.index = {part: i for i, part in enumerate(sorted(marks))}
        self.weights = np.zeros(len(self.index))
        self.bias = 0.0
        self.steps = np.zeros((2, 2))

    def marked(self, word: str) -> tuple[int, ...]:
        return tuple(self.index[p] for p in parts(word) if p in self.index)

    def fit(self, chains: list[list[tuple[int, ...]]], labels: list[list[int]], rounds: int = 120, decay: float = 1e-3) -> None:
        """Ascend the likelihood of labelled chains (marks of each token). Shorter chains are
        padded, and what is padded counts for nothing."""
        n, length = len(chains), max(map(len, chains))
        real = np.arange(length)[:, None] < np.array([len(chain) for chain in chains])
        y = np.array([own + [0] * (length - len(own)) for own in labels], float).T
        flat = np.array([(t * n + i, m) for i, chain in enumerate(chains) for t, marks in enumerate(chain) for m in marks], np.int64).reshape(-1, 2)
        pair = np.zeros((2, 2))
        for a in (0, 1):
            for b in (0, 1):
                pair[a, b] = ((y[:-1] == a) & (y[1:] == b) & real[1:]).sum()
        speed = [np.zeros_like(self.weights), 0.0, np.zeros((2, 2))]
        for _ in range(rounds):
            u = np.bincount(flat[:, 0], self.weights[flat[:, 1]], minlength=length * n).reshape(length, n) + self.bias
            e, s = np.exp(np.clip(u, -30, 30)), np.exp(self.steps)
            r, b = np.empty_like(e), np.ones_like(e)
            r[0] = e[0]
            for t in range(1, length):
                r[t] = e[t] * (s[0, 1] + r[t - 1] * s[1, 1]) / (s[0, 0] + r[t - 1] * s[1, 0])
            for t in range(length - 2, -1, -1):
                onward = (s[1, 0] + s[1, 1] * e[t + 1] * b[t + 1]) / (s[0, 0] + s[0, 1] * e[t + 1] * b[t + 1])
                b[t] = np.where(real[t + 1], onward, 1.0)
            p = r * b / (1 + r * b)
            after = e[1:] * b[1:]
            joint = np.array([[np.ones_like(after) * s[0, 0], s[0, 1] * after], [r[:-1] * s[1, 0], r[:-1] * s[1, 1] * after]])
            joint *= real[1:] / joint.sum((0, 1))
            off = ((y - p) * real).ravel()
            steps = [
                np.bincount(flat[:, 1], off[flat[:, 0]], minlength=len(self.weights)) / n - decay * self.weights,
                off.sum() / n - decay * self.bias,
                (pair - joint.sum((2, 3))) / n - decay * self.steps,
            ]
            speed = [v + g * g for v, g in zip(speed, steps)]
            move = [0.5 * g / np.sqrt(v + 1e-8) for v, g in zip(speed, steps)]
            self.weights, self.bias, self.steps = self.weights + move[0], self.bias + move[1], self.steps + move[2]

    def prepare(self) -> None:
        """Steps over 0, 1, 2 ... unmarked tokens to a marked one, and to the end of a text."""
        step = np.exp(self.steps)
        plain = step * np.array([1.0, math.exp(self.bias)])
        power, self.between, self.tails = np.eye(2), [], []
        for _ in range(GAPS + 1):
            self.between.append((power @ step).tolist())
            self.tails.append(float(power[1].sum() / power[0].sum()))
            power = power @ plain
            power /= power.sum()

    def marginals(self, at: list[int], marks: list[tuple[int, ...]], length: int) -> list[float]:
        """The probability of the toxic state at each marked token of a text of ``length``
        tokens. It is exact for the whole chain: the unmarked tokens between two marked ones
        are one matrix."""
        emit = [math.exp(max(-30.0, min(30.0, self.bias + sum(self.weights[m] for m in ms)))) for ms in marks]

        def onward(ratio, m):
            return (m[0][1] + ratio * m[1][1]) / (m[0][0] + ratio * m[1][0])

        forward = [emit[0] * (onward(math.exp(self.bias), self.between[min(at[0] - 1, GAPS)]) if at[0] else 1.0)]
        between = [self.between[min(b - a - 1, GAPS)] for a, b in zip(at, at[1:])]
        for m, e in zip(between, emit[1:]):
            forward.append(e * onward(forward[-1], m))
        back = [self.tails[min(length - at[-1] - 1, GAPS)]]
        for m, e in zip(reversed(between), reversed(emit[1:])):
            b = e * back[-1]
            back.append((m[1][0] + m[1][1] * b) / (m[0][0] + m[0][1] * b))
        return [r * b / (1 + r * b) for r, b in zip(forward, reversed(back))]


class ToxicityModel:
    """The field, and the logistic curve from summed marginals to a document's score."""

    def __init__(self, texts: list[str], toxic: list[int], chain: int = 32):
        words = [WORD.findall((t or "").lower()) for t in texts]
        share = (sum(toxic) + 0.5) / (len(toxic) + 1)
        self.curve = (math.log(share / (1 - share)), 0.0)
        marks = marking_parts([set(w) for w in words], toxic)
        self.field = Field(marks) if marks else None
        if not marks:
            return
        known: dict[str, tuple] = {}
        chains, labels, plain = [], [], 0
        for own, label in zip(words, toxic):
            for start in range(0, len(own), chain):
                tokens = [known.get(w) if w in known else known.setdefault(w, self.field.marked(w)) for w in own[start : start + chain]]
                plain += not any(tokens)
                if any(tokens) or plain % 16 == 0:  # most stretches have nothing marked and are all alike
                    chains.append(tokens)
                    labels.append([int(label and bool(t)) for t in tokens])
        if chains:
            self.field.fit(chains, labels)
        self.field.prepare()
        sums = np.array([min(4.0, sum(p for *_, p in self.tokens(t))) for t in texts])
        y, a, b = np.array(toxic, float), *self.curve
        for _ in range(30):  # Newton's method with a weak pull to zero
            p = 1 / (1 + np.exp(-(a + b * sums)))
            w = p * (1 - p)
            hessian = np.array([[w.sum(), (w * sums).sum()], [(w * sums).sum(), (w * sums**2).sum()]]) + 0.05 * np.eye(2)
            step = np.linalg.solve(hessian, [(y - p).sum() - 0.05 * a, ((y - p) * sums).sum() - 0.05 * b])
            a, b = a + float(np.clip(step[0], -2, 2)), b + float(np.clip(step[1], -2, 2))
        self.curve = (a, max(0.0, b))

    def tokens(self, text: str | None) -> list[tuple[int, int, float]]:
        """(start, end, probability) of the marked tokens of a text, in code points."""
        if self.field is None or not text:
            return []
        cache = self.__dict__.setdefault("_cache", {})
        if len(cache) > 1_000_000:
            cache.clear()
        words = WORD.findall(low := text.lower())
        at, marks = [], []
        for i, w in enumerate(words):
            found = cache.get(w)
            if found is None:
                found = cache[w] = self.field.marked(w)
            if found:
                at.append(i)
                marks.append(found)
        if not at:
            return []
        # Lower-casing can lengthen a text; its offsets hold for the original otherwise.
        places = [m.span() for m in WORD.finditer(low if len(low) == len(text) else text)]
        if len(places) != len(words):
            places = [m.span() for m in WORD.finditer(low)]
        return [(*places[i], p) for i, p in zip(at, self.field.marginals(at, marks, len(words)))]

    def score(self, tokens: list[tuple[int, int, float]]) -> float:
        a, b = self.curve
        return 1 / (1 + math.exp(-(a + b * min(4.0, sum(p for *_, p in tokens)))))


def learn_toxicity(documents: DataFrame, labels: DataFrame, rows: int = 1000, key: str = "doc_id", text: str = "text", label: str = "toxic") -> ToxicityModel:
    """Fit to at most ``rows`` labelled documents of each class, first by hash of their key.
    ``labels`` holds the rows to learn from."""
    known = labels.where(F.col(label).isin(0, 1)).select(key, F.col(label).alias("_label"))
    chosen = [known.where(F.col("_label") == v).orderBy(F.xxhash64(key), key).limit(rows) for v in (1, 0)]
    sample = documents.select(key, text).join(F.broadcast(chosen[0].unionAll(chosen[1])), key)  # 2 * rows keys
    found = sorted((r._label, r[key], r[text] or "") for r in sample.collect())
    return ToxicityModel([t for _, _, t in found], [y for y, _, _ in found]) if found else ToxicityModel([""], [0])


def score_toxicity(documents: DataFrame, model: ToxicityModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, score, spans): the score of every whole text, and the offending tokens as
    (start, end) in code points, end exclusive."""

    def work(rows):
        found = [model.tokens(t) for t in rows[text]]
        spans = [[{"start": s, "end": e} for s, e, p in f if p > 0.5] for f in found]
        return {key: rows[key], "score": [model.score(f) for f in found], "spans": spans}

    kind = documents.schema[key].dataType.simpleString()
    return map_rows(documents.select(key, text), lambda: work, f"{key} {kind}, score double, spans array<struct<start:int,end:int>>")


def without_toxic(documents: DataFrame, model: ToxicityModel, least: float = 0.3, text: str = "text") -> DataFrame:
    """The documents that score below ``least``, with all their columns."""

    def work(rows):
        keep = [i for i, t in enumerate(rows[text]) if model.score(model.tokens(t)) < least]
        return {name: [values[i] for i in keep] for name, values in rows.items()}

    return map_rows(documents, lambda: work, documents.schema)
