"""Secrets in texts: fixed patterns, and formats learnt from the secrets they find.

Three patterns find credentials of known kinds. Their finds are labelled examples from
which one probabilistic automaton per kind is inferred: a prefix tree counts how the
examples go on after every prefix, and states whose counts do not differ significantly are
merged (the ALERGIA criterion), which turns the tree into loops over the characters a
format allows. Every other token of a text that could be a credential is then scored with
all automata; one that fits a format, and fits it better than the automaton of ordinary words
and identifiers, is a find too. Ordinary are only tokens too short to be a credential, so many
secrets of one format never make that format look ordinary.

Characters are read as classes (digit, a-f, other lower case, A-F, other upper case, and
each symbol for itself), since the formats differ in classes and lengths, not in letters.

Null and empty texts have no secrets. Without any labelled example there is no automaton and
only the fixed patterns count. Repeated rows are scanned each on their own.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harmonia.llm.shared import map_rows, stored

KINDS = ("assign", "access", "hex")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
# Tokens long enough to be a credential; one also needs a digit and a letter.
TOKEN = re.compile(r"[A-Za-z0-9+/_=-]{16,}")
MIXED = re.compile(r"(?=.*[0-9])(?=.*[A-Za-z])")
# Whole tokens that are too short for that; they show what is ordinary.
SHORT = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{3,15}(?![A-Za-z0-9+/_=-])")

CLASSES = {**{c: "d" for c in "0123456789"}, **{c: "h" for c in "abcdef"}, **{c: "H" for c in "ABCDEF"}}
END = "$"


def shape(token: str) -> str:
    """The token with every character replaced by its class."""
    return "".join(CLASSES.get(c) or ("l" if c.islower() else "L" if c.isupper() else c) for c in token)


def pattern_finds(text: str) -> list[tuple[int, int, int, int]]:
    """(start, kind, end, start of the credential) of the fixed patterns, by start and kind."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m.start()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m.start()) for m in HEX.finditer(text)]
    return sorted(found)


class Automaton:
    """A probabilistic automaton over character classes, inferred by merging states.

    ``next[state][symbol]`` is (state, probability); the end of a token is a symbol too.
    """

    def __init__(self, shapes: list[str], alpha: float = 0.05, min_count: int = 8):
        self.count, self.edges = [Counter()], [{}]
        for text in shapes:
            at = 0
            for symbol in text:
                self.count[at][symbol] += 1
                if symbol not in self.edges[at]:
                    self.edges[at][symbol] = len(self.edges)
                    self.edges.append({})
                    self.count.append(Counter())
                at = self.edges[at][symbol]
            self.count[at][END] += 1
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        self.min_count = min_count
        self._merge()
        self.next = {}
        for state in self._reachable():
            total = sum(self.count[state].values())
            self.next[state] = {s: (self.edges[state].get(s), n / total) for s, n in self.count[state].items()}

    def _reachable(self) -> list[int]:
        seen, order = {0}, [0]
        for state in order:
            for to in self.edges[state].values():
                if to not in seen:
                    seen.add(to)
                    order.append(to)
        return order

    def _compatible(self, a: int, b: int) -> bool:
        """Whether two states go on alike, as do the states reached from them by one symbol
        each, as far as the counts can tell."""
        pairs = [(a, b)]
        while pairs:
            a, b = pairs.pop()
            n, m = sum(self.count[a].values()), sum(self.count[b].values())
            if min(n, m) < self.min_count:
                continue
            limit = self.bound * (1 / math.sqrt(n) + 1 / math.sqrt(m))
            for symbol in self.count[a].keys() | self.count[b].keys():
                if abs(self.count[a][symbol] / n - self.count[b][symbol] / m) > limit:
                    return False
            pairs += [(self.edges[a][s], self.edges[b][s]) for s in self.edges[a].keys() & self.edges[b].keys() if self.edges[a][s] != self.edges[b][s]]
        return True

    def _fold(self, into: int, tree: int) -> None:
        """Add the counts of a subtree to a state and, symbol by symbol, to what follows it."""
        pairs = [(into, tree)]
        while pairs:
            a, b = pairs.pop()
            self.count[a].update(self.count[b])
            for symbol, child in self.edges[b].items():
                if symbol in self.edges[a]:
                    pairs.append((self.edges[a][symbol], child))
                else:
                    self.edges[a][symbol] = child

    def _distance(self, a: int, b: int) -> float:
        n, m = sum(self.count[a].values()), sum(self.count[b].values())
        return sum(abs(self.count[a][s] / n - self.count[b][s] / m) for s in self.count[a].keys() | self.count[b].keys())

    def _merge(self) -> None:
        """Settle the states next to the kept ones, the best known first: each is merged into
        the kept state most like it, or kept itself when it differs from all."""
        kept = [0]
        while True:
            open_edges = [(k, s, to) for k in kept for s, to in self.edges[k].items() if to not in kept]
            if not open_edges:
                return
            parent, symbol, state = max(open_edges, key=lambda e: (sum(self.count[e[2]].values()), e[1]))
            alike = [k for k in kept if self._compatible(k, state)]
            if alike:
                same = min(alike, key=lambda k: (self._distance(k, state), k))
                self.edges[parent][symbol] = same
                self._fold(same, state)
            else:
                kept.append(state)

    def score(self, text: str, floor: float = 1e-4) -> float:
        """Mean log-likelihood per symbol of a token's shape, its end included."""
        state, total = 0, 0.0
        for i, symbol in enumerate(text + END):
            to, p = self.next[state].get(symbol, (None, 0.0))
            total += math.log(max(p, floor))
            if to is None:
                if symbol == END:
                    break
                return (total + (len(text) - i) * math.log(floor)) / (len(text) + 1)
            state = to
        return total / (len(text) + 1)


def candidates(text: str | None) -> tuple[list[dict], list[dict]]:
    """The finds of the patterns, and the other tokens that could be credentials."""
    text = text or ""
    finds = pattern_finds(text)
    found = [{"start": s, "kind": k, "end": e, "secret": text[c:e]} for s, k, e, c in finds]
    others = []
    for m in TOKEN.finditer(text):
        if MIXED.match(m[0]) and not any(s < m.end() and m.start() < e for s, _, e, _ in finds):
            others.append({"start": m.start(), "end": m.end(), "token": m[0]})
    return found, others


def ordinary_tokens(text: str | None, found: list[dict], most: int = 16) -> list[str]:
    """Up to ``most`` words and short identifiers around the middle of a text, without finds."""
    text, out = text or "", []
    for m in SHORT.finditer(text, max(0, len(text) // 2 - 200)):
        if len(out) == most:
            break
        if not any(f["start"] < m.end() and m.start() < f["end"] for f in found):
            out.append(m[0])
    return out


def scan(documents: DataFrame, key: str, text: str) -> DataFrame:
    """One pass over the texts: (key, found, others, usual). Only their few tokens leave this
    step; ``usual`` holds some ordinary ones."""

    def work(rows):
        both = [candidates(value) for value in rows[text]]
        usual = [ordinary_tokens(value, f) for value, (f, _) in zip(rows[text], both)]
        return {key: rows[key], "found": [f for f, _ in both], "others": [o for _, o in both], "usual": usual}

    kind = documents.schema[key].dataType.simpleString()
    token = "start:int,end:int,token:string"
    return map_rows(
        documents.select(key, text),
        lambda: work,
        f"{key} {kind}, found array<struct<start:int,kind:int,end:int,secret:string>>, others array<struct<{token}>>, usual array<string>",
    )


def learn_formats(scanned: DataFrame, examples: int = 1500, ordinary: int = 3000) -> dict[str, Automaton]:
    """Automata of the kinds and of ordinary tokens, from bounded samples of both.

    ``examples`` distinct secrets of each kind and ``ordinary`` usual tokens of up to 256
    characters, in the order of their hashes, are read.
    """

    def sample(tokens: DataFrame, size: int) -> list[str]:
        chosen = tokens.where(F.length("t") <= 256).distinct().orderBy(F.xxhash64("t"), "t").limit(size)
        return [shape(r.t) for r in chosen.collect()]

    finds = scanned.select(F.explode("found").alias("f")).select("f.kind", F.col("f.secret").alias("t"))
    shapes = {kind: sample(finds.where(F.col("kind") == i), examples) for i, kind in enumerate(KINDS)}
    shapes["ordinary"] = sample(scanned.select(F.explode("usual").alias("t")), ordinary)
    return {kind: Automaton(found) for kind, found in shapes.items() if found}


def judge(models: dict[str, Automaton], least: float, margin: float):
    """A function from (found, others) to spans, by start, with the learnt finds added."""
    formats = [(k, m) for k, m in models.items() if k != "ordinary"]
    usual = models.get("ordinary")

    def spans(found: list[dict], others: list[dict]) -> list[dict]:
        own = [(f["start"], f["kind"], f["end"], KINDS[f["kind"]], None) for f in found]
        for t in others:
            looks = shape(t["token"])
            score, kind = max(((m.score(looks), k) for k, m in formats), default=(-math.inf, ""))
            if score >= least and (usual is None or score >= usual.score(looks) + margin):
                own.append((t["start"], len(KINDS), t["end"], f"like_{kind}", score))
        return [{"start": s, "end": e, "kind": k, "score": p} for s, _, e, k, p in sorted(own, key=lambda x: x[:3])]

    return spans


def find_secrets(
    documents: DataFrame, key: str = "doc_id", text: str = "text", examples: int = 1500, least: float = -1.6, margin: float = 0.3
) -> DataFrame:
    """(key, spans) per document; a span is (start, end, kind, score) in code points, end
    exclusive. ``kind`` is a pattern's name, or ``like_`` and the format that a learnt find
    fits; ``score`` is its log-likelihood per character (null for finds of the patterns).

    A token is a learnt find when a format explains it with at least ``least`` per character
    and by ``margin`` better than the automaton of ordinary tokens does.
    """
    scanned = stored(scan(documents, key, text), "credentials")
    models = learn_formats(scanned, examples)

    def make():
        spans = judge(models, least, margin)
        return lambda rows: {key: rows[key], "spans": [spans(f, o) for f, o in zip(rows["found"], rows["others"])]}

    kind = documents.schema[key].dataType.simpleString()
    return map_rows(scanned, make, f"{key} {kind}, spans array<struct<start:int,end:int,kind:string,score:double>>")


def without_secrets(
    documents: DataFrame, key: str = "doc_id", text: str = "text", examples: int = 1500, least: float = -1.6, margin: float = 0.3
) -> DataFrame:
    """All documents with all their columns; each secret in the text becomes its ``[kind]``.

    The texts are read twice, to learn the formats and to rewrite, and never shuffled.
    """
    models = learn_formats(stored(scan(documents, key, text), "credentials"), examples)

    def make():
        spans = judge(models, least, margin)

        def redacted(value):
            out, at = [], 0
            for s in spans(*candidates(value)):
                if s["start"] >= at:
                    out += [value[at : s["start"]], f"[{s['kind']}]"]
                at = max(at, s["end"])
            return "".join(out) + value[at:] if out else value

        return lambda rows: {**rows, text: [redacted(value) for value in rows[text]]}

    return map_rows(documents, make, documents.schema)
