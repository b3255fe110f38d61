"""Token counts of byte-level byte-pair vocabularies, by merging arrays of pre-tokens.

A text is cut into pre-tokens as the vocabulary's library does; each starts as one symbol per
byte. All new pre-tokens of a batch lie in one ragged array. In each step every pre-token
finds its adjacent pair of lowest merge rank, and all these pairs are merged at once; when no
pair has a rank, the symbols left are the tokens. Counts of pre-tokens are remembered within
a task, so that common words are merged once.

Null and empty texts have no tokens. The string of a special token inside a text is one
token, as is the library's default.
"""

from __future__ import annotations

import json

import numpy as np
import regex
from pyspark.sql import DataFrame

from harmonia.llm.shared import map_rows

PRE_TOKENS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NONE = np.iinfo(np.int64).max
REMEMBERED = 500_000  # pre-tokens whose counts a task keeps


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in byte-level vocabularies: printable Latin-1
    characters for themselves, the other bytes by characters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {**{chr(b): b for b in printable}, **{chr(256 + i): b for i, b in enumerate(others)}}


class Merges:
    """The merge table of a vocabulary file: sorted pair keys with their ranks and results."""

    def __init__(self, vocabulary: str):
        data = json.loads(vocabulary)
        ids = data["model"]["vocab"]
        self.size = max(ids.values()) + 1
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in byte_letters().items():
            self.byte_ids[byte] = ids[letter]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in data["model"]["merges"]]
        keys = np.array([ids[a] * self.size + ids[b] for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.made = np.array([ids[a + b] for a, b in pairs], np.int64)
        special = [t["content"] for t in data.get("added_tokens", [])]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NONE)

    def symbols_left(self, pre_tokens: list[bytes]) -> np.ndarray:
        """How many symbols remain of each pre-token once nothing can be merged."""
        counts = np.array([len(p) for p in pre_tokens], np.int64)
        owner = np.repeat(np.arange(len(pre_tokens)), counts)
        symbols = self.byte_ids[np.frombuffer(b"".join(pre_tokens), np.uint8)]
        while len(symbols) > 1:
            rank = np.where(owner[:-1] == owner[1:], self.rank(symbols[:-1], symbols[1:]), NONE)
            first = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lowest = np.minimum.reduceat(np.r_[rank, NONE], first)
            busy = np.repeat(lowest, np.diff(np.r_[first, len(owner)]))
            merge = (rank == busy[:-1]) & (rank != NONE)
            # Of overlapping equal pairs (as in "aaa"), the first, third, ... are merged.
            at = np.flatnonzero(merge)
            if len(at):
                run = np.flatnonzero(np.r_[True, np.diff(at) != 1])
                place = np.arange(len(at)) - np.repeat(run, np.diff(np.r_[run, len(at)]))
                at = at[place % 2 == 0]
                symbols[at] = self.made[rank[at]]
                np.subtract.at(counts, owner[at], 1)
            keep = busy != NONE  # pre-tokens without a pair to merge are done
            keep[at + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return counts

    def counter(self):
        """A function from a text to its number of tokens, with a memory of pre-tokens."""
        known: dict[str, int] = {}

        def count_all(texts: list[str | None]) -> list[int]:
            if len(known) > REMEMBERED:
                known.clear()
            parts, specials = [], []
            for text in texts:
                pieces = self.special.split(text or "") if self.special else [text or ""]
                parts.append([p for piece in pieces for p in PRE_TOKENS.findall(piece)])
                specials.append(len(pieces) - 1)
            new = list({p for own in parts for p in own if p not in known})
            known.update(zip(new, self.symbols_left([p.encode() for p in new]).tolist()))
            return [sum(map(known.__getitem__, own)) + n for own, n in zip(parts, specials)]

        return count_all


def count_tokens(documents: DataFrame, vocabulary_file: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_bytes, n_tokens) of every whole text. The vocabulary file (a tokenizer's JSON
    of a few MB) is read once where this is called and sent along with the tasks."""
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = documents.sparkSession.sparkContext.broadcast(file.read())

    def make():
        count_all = Merges(vocabulary.value).counter()
        return lambda rows: {
            key: rows[key],
            "n_bytes": [len((t or "").encode()) for t in rows[text]],
            "n_tokens": count_all(rows[text]),
        }

    kind = documents.schema[key].dataType.simpleString()
    return map_rows(documents.select(key, text), make, f"{key} {kind}, n_bytes long, n_tokens long")
