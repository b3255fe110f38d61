"""Licence notices found by ordered signature rules, in built-in expressions only.

A text is reduced to its words (letters, digits and non-ASCII characters, A to Z in lower
case) joined by single spaces. Each rule has a keyword, a literal phrase that gates it, and
a regular expression; rules whose keyword is absent cost one substring search. All matches
become word intervals. An interval inside one of a longer or, for equal intervals, an
earlier rule is suppressed, so "gnu lesser general public license" is one notice and not
also the "general public license" inside it.

Null and empty texts have no words and no notices. Repeated rows are scanned each on their
own. Columns of the input other than the text do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harmonia.llm.shared import lower_ascii

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that always count, with their labels.
BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# label: (name as words, versions a notice may give)
FAMILIES = {
    "agpl": ("gnu affero general public|affero general public|agpl", "1 3"),
    "lgpl": ("gnu lesser general public|lesser general public|gnu library general public|lgpl", "2 2_1 3"),
    "gpl": ("gnu general public|gnu gpl|gpl", "1 2 3"),
    "gfdl": ("gnu free documentation|gfdl", "1_1 1_2 1_3"),
    "apache": ("apache software|apache", "1_0 1_1 2 2_0"),
    "mpl": ("mozilla public|mpl", "1_0 1_1 2_0"),
    "epl": ("eclipse public|epl", "1_0 2_0"),
    "cddl": ("common development and distribution|cddl", "1_0 1_1"),
    "eupl": ("european union public|eupl", "1_0 1_1 1_2"),
    "artistic": ("artistic", "1_0 2_0"),
    "mit": ("mit|expat|x11", ""),
    "isc": ("isc", ""),
    "zlib": ("zlib|zlib libpng", ""),
    "boost": ("boost software|bsl", "1_0"),
    "bsd": ("bsd|new bsd|simplified bsd|modified bsd|berkeley software distribution", "2_clause 3_clause 4_clause"),
    "python": ("python software foundation|psf", "2"),
    "ofl": ("sil open font|ofl", "1_0 1_1"),
    "odbl": ("open database|odbl", "1_0"),
    "wtfpl": ("do what the fuck you want to public|wtfpl", "2"),
    "unlicense": ("unlicense", ""),
}
CREATIVE_COMMONS = {
    "cc-by-nc-nd": "by nc nd|attribution noncommercial noderivatives|attribution noncommercial noderivs",
    "cc-by-nc-sa": "by nc sa|attribution noncommercial sharealike",
    "cc-by-nc": "by nc|attribution noncommercial",
    "cc-by-nd": "by nd|attribution noderivatives|attribution noderivs",
    "cc-by-sa": "by sa|attribution sharealike|attribution share alike",
    "cc-by": "by|attribution",
    "cc0": "zero|0",
}
# Sentences that are part of a licence's own text.
SENTENCES = {
    "mit": "permission is hereby granted free of charge to any person obtaining a copy",
    "isc": "permission to use copy modify and or distribute this software for any purpose",
    "bsd": "redistribution and use in source and binary forms with or without modification",
    "zlib": "this software is provided as is without any express or implied warranty",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "proprietary": "all rights reserved",
    "public-domain": "released into the public domain|dedicated to the public domain",
}


def signature_rules() -> list[tuple[str, str, str, float, bool]]:
    """(keyword, regular expression over words, label, confidence, base), first rule first.

    Every name of a family gives one rule per way to state a licence, and every version
    one more, which makes a few hundred rules out of the tables above.
    """
    rules = [(phrase, phrase, label, 0.9, True) for phrase, label in BASE_PHRASES.items()]
    for label, phrases in SENTENCES.items():
        rules += [(p, p, label, 0.6 if label == "proprietary" else 1.0, False) for p in phrases.split("|")]
    for label, (names, versions) in FAMILIES.items():
        for name in names.split("|"):
            rules.append((f"{name} licen", f"(?:the )?{name} licen[cs]e", label, 0.9, False))
            rules.append((f"identifier {name}", f"spdx license identifier {name}", label, 1.0, False))
            rules.append((f"under {name}", f"licen[cs]ed under {name}", label, 0.8, False))
            for version in versions.split():
                number = version.replace("_", " ")
                rules.append(
                    (f"{name} ", f"{name} (?:licen[cs]e )?(?:version |v )?v?{number}", f"{label}-{version.replace('_', '.')}", 1.0, False)
                )
    for label, names in CREATIVE_COMMONS.items():
        for name in names.split("|"):
            for prefix in ("cc", "creative commons"):
                rules.append((f"{prefix} {name}", f"{prefix} {name}(?: [1-4] [05])?", label, 0.9, False))
    return rules


def joined_words(text: Column) -> Column:
    """The words of a text joined by single spaces; empty for null."""
    return F.trim(F.regexp_replace(lower_ascii(F.coalesce(text, F.lit(""))), SEPARATORS, " "))


def spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def word_count(words: Column) -> Column:
    return F.when(words == "", 0).otherwise(spaces(words) + 1).cast("long")


def gate_pattern(rules: list[tuple]) -> str:
    """One expression that every text with a notice matches: the longest keyword words,
    grouped by first letter so that most words of a text fail at once."""
    letters: dict[str, list[str]] = {}
    for word in sorted({max(keyword.split(), key=len) for keyword, *_ in rules}):
        letters.setdefault(word[0], []).append(word[1:])
    return f" (?:{'|'.join(f'{letter}(?:{'|'.join(rest)})' for letter, rest in letters.items())})"


def license_notices(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per match of a rule: (key, n_words, start, end, label, confidence, base,
    suppressed), and one row with null positions for a text without any.

    ``start`` and ``end`` count words, end exclusive. The regular expressions run only over
    texts that hold the rule's keyword; only word positions are shuffled.
    """
    rules = signature_rules()
    rule_column = F.array(
        *[
            F.struct(
                F.lit(i).alias("rank"), F.lit(f" {keyword}").alias("keyword"), F.lit(f" (?:{pattern})(?= )").alias("pattern"),
                F.lit(label).alias("label"), F.lit(confidence).alias("confidence"), F.lit(base).alias("base"),
            )
            for i, (keyword, pattern, label, confidence, base) in enumerate(rules)
        ]
    )
    words = documents.select(F.col(key), F.concat(F.lit(" "), joined_words(F.col(text)), F.lit(" ")).alias("words"))
    possible = F.filter(rule_column, lambda r: F.contains(F.col("words"), r["keyword"]))
    gated = words.select(key, "words", F.explode_outer(F.when(F.col("words").rlike(gate_pattern(rules)), possible)).alias("rule"))
    matches = gated.select(
        key,
        F.when(F.col("words") == "  ", 0).otherwise(spaces(F.col("words")) - 1).cast("long").alias("n_words"),
        "rule",
        F.posexplode_outer(
            F.arrays_zip(
                F.transform(F.regexp_extract_all("words", F.col("rule.pattern"), F.lit(0)), spaces).alias("size"),
                F.transform(F.split("words", F.col("rule.pattern"), -1), spaces).alias("gap"),
            )
        ).alias("i", "part"),
    ).where("part.size IS NOT NULL OR coalesce(i, 0) = 0")
    before = Window.partitionBy(key, "rule.rank").orderBy("i")
    placed = (
        matches.repartition(key)
        .withColumn("end", F.sum(F.col("part.gap") + F.col("part.size")).over(before))
        .select(key, "n_words", (F.col("end") - F.col("part.size")).alias("start"), "end", "rule.*")
    )
    wider = Window.partitionBy(key).orderBy("start", F.desc("end"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select(
        key, "n_words", "start", "end", "label", "confidence", "base",
        F.coalesce(F.max("end").over(wider) >= F.col("end"), F.lit(False)).alias("suppressed"),
    )


def license_report(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: words, places of the base phrases, labels, and a score, the
    highest confidence of a notice that is not suppressed (0 without any)."""
    match = F.col("start").isNotNull()
    base, kept = match & F.col("base"), match & ~F.col("suppressed")
    labels = lambda wanted: F.array_join(F.array_sort(F.collect_set(F.when(wanted, F.col("label")))), ",")
    return license_notices(documents, key, text).groupBy(key).agg(
        F.max("n_words").alias("n_words"),
        F.count(F.when(base, 1)).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        labels(base).alias("base_labels"),
        labels(base | kept).alias("labels"),
        F.coalesce(F.max(F.when(kept, F.col("confidence"))), F.lit(0.0)).alias("score"),
    )
