"""Plain-Python versions of the operators, for small inputs: {key: text} in, rows out."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from hashlib import sha256

BLANKS = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def repeated_bytes(texts, length):
    data = {i: (t or "").encode() for i, t in texts.items()}
    seen = Counter(b[s : s + length] for b in data.values() for s in range(len(b) - length + 1))
    out = {}
    for i, b in data.items():
        gone = set()
        for s in range(len(b) - length + 1):
            if seen[b[s : s + length]] > 1:
                gone.update(range(s, s + length))
        out[i] = (len(b), len(gone), sha256(bytes(c for k, c in enumerate(b) if k not in gone)).hexdigest())
    return out


def repeated_phrases(texts, length):
    seen, out = set(), {}
    for i in sorted(texts):
        words, gone = BLANKS.findall(texts[i] or ""), set()
        for s in range(len(words) - length + 1):
            phrase = tuple(words[s : s + length])
            if phrase in seen:
                gone.update(range(s, s + length))
            seen.add(phrase)
        out[i] = (len(words), len(gone), sha256(" ".join(w for k, w in enumerate(words) if k not in gone).encode()).hexdigest())
    return out


def near_duplicates(texts, percent, size=5):
    sets = {}
    for i, t in texts.items():
        words = BLANKS.findall(lower(t))
        sets[i] = {tuple(words[s : s + size]) for s in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def decontamination(texts, items, size):
    windows = defaultdict(set)
    for item, text in items:
        words = LETTERS.findall(lower(text))
        width = min(size, len(words))
        for s in range(len(words) - width + 1 if width else 0):
            windows[tuple(words[s : s + width])].add(item)
    out = {}
    for i, t in texts.items():
        words, hit, found = LETTERS.findall(lower(t)), set(), set()
        for width in {len(w) for w in windows}:
            for s in range(len(words) - width + 1):
                if tuple(words[s : s + width]) in windows:
                    hit.update(range(s, s + width))
                    found |= windows[tuple(words[s : s + width])]
        out[i] = (len(words), len(hit), len(found), sha256(",".join(sorted(map(str, found))).encode()).hexdigest(), bool(hit))
    return out


def base_licenses(texts, phrases):
    out = {}
    for i, t in texts.items():
        words = LETTERS.findall(lower(t))
        at = [(s, label) for p, label in phrases.items() for s in range(len(words)) if words[s : s + len(p.split())] == p.split()]
        places = [s for s, _ in at]
        out[i] = (len(words), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in at})))
    return out
