"""Benchmark passages found in training documents, in built-in expressions only.

A window is ``size`` consecutive words of a benchmark item (an item of fewer words is one
window). A document word inside any occurrence of a window is hit.

Any window of n words covers one whole block of (n + 1) // 2 words among the blocks that
start at multiples of that length. So a document is first looked up block by block, not
word by word, in the hash set of all such word groups of the benchmark. Only the documents
with matching blocks are read again, and only around these blocks are the full windows
compared. The set is broadcast when the planner finds it small, and joined by key otherwise;
the rows that meet it hold a place and a hash, no words.

Null, empty and wordless texts have no words, so documents of that kind are clean and items
of that kind match nothing. Repeated items each count as an item. Other columns of both
tables are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harmonia.llm.licenses import joined_words, word_count
from harmonia.llm.shared import stored

WINDOW_WORDS = 10


def word_group(words: str, start: Column, size: int) -> Column:
    """A hash of ``size`` words from ``start`` on; null where the text ends before that."""
    return F.when(
        start + size <= F.size(words), F.xxhash64(*[F.get(F.col(words), start + i) for i in range(size)])
    )


def benchmark_windows(benchmark: DataFrame, size: int, item: str, text: str) -> DataFrame:
    """(item, width, window): the distinct windows of every item, their words joined by spaces."""
    words = benchmark.select(F.col(item).alias("item"), joined_words(F.col(text)).alias("t")).where("t != ''")
    return (
        words.select("item", F.split("t", " ").alias("w"))
        .withColumn("width", F.least(F.size("w"), F.lit(size)))
        .select("item", "width", "w", F.explode(F.sequence(F.lit(0), F.size("w") - F.col("width"))).alias("start"))
        .select("item", "width", words_from("w", F.col("start"), F.col("width")).alias("window"))
        .distinct()
    )


def words_from(words: str, start: Column, size: Column) -> Column:
    """``size`` words from ``start`` on, joined by spaces."""
    return F.array_join(F.slice(words, start + 1, size), " ")


def matching_blocks(documents: DataFrame, windows: DataFrame, width: int, key: str, text: str) -> DataFrame:
    """(key, blocks): the documents that share a block of words with a window of ``width``
    words, and where these blocks begin."""
    half = (width + 1) // 2
    own = windows.select(F.split("window", " ").alias("w"))
    groups = own.select(F.explode(F.array(*[word_group("w", F.lit(i), half) for i in range(width - half + 1)])).alias("group")).distinct()
    words = documents.select(F.col(key), F.split(joined_words(F.col(text)), " ").alias("words"))
    blocks = words.select(key, "words", F.explode(F.sequence(F.lit(0), F.size("words") - 1, F.lit(half))).alias("at"))
    found = blocks.select(key, "at", word_group("words", F.col("at"), half).alias("group")).join(groups, "group")
    return found.groupBy(key).agg(F.collect_set("at").alias("blocks"))


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    size: int = WINDOW_WORDS,
    key: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """(key, start, width, item): every occurrence of a benchmark window in a document, with
    its first word counted from 0."""
    windows = benchmark_windows(benchmark, size, item, item_text)
    widths = sorted(r.width for r in windows.select("width").distinct().collect())  # at most ``size`` of them
    no_key = F.lit(None).cast(documents.schema[key].dataType).alias(key)
    hits = windows.where("false").select(no_key, F.lit(0).cast("long").alias("start"), F.lit(0).alias("width"), "item")
    for width in widths:
        own = windows.where(F.col("width") == width)
        # Stored, so that the planner knows how few documents are left to read again.
        near = stored(matching_blocks(documents, own, width, key, text), "blocks")
        words = documents.select(key, F.col(text).alias("own_text")).join(near, key)
        # Windows that cover a block begin up to half a window before it; each window is
        # looked up from the first whole block it covers.
        starts = words.select(key, F.split(joined_words(F.col("own_text")), " ").alias("words"), F.explode("blocks").alias("at")).select(
            key, "words", F.explode(F.sequence(F.greatest(F.lit(0), F.col("at") - (width + 1) // 2 + 1), F.col("at"))).alias("start")
        )
        whole = starts.where(F.col("start") + width <= F.size("words"))
        found = whole.select(key, F.col("start").cast("long"), words_from("words", F.col("start"), F.lit(width)).alias("window")).join(
            own.select("item", "window"), "window"
        )
        hits = hits.unionAll(found.select(key, "start", F.lit(width).alias("width"), "item"))
    return hits


def decontamination_report(
    documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, key: str = "doc_id", text: str = "text", item: str = "item_id"
) -> DataFrame:
    """One row per document: its words, the words hit and the items found in it."""
    hits = benchmark_hits(documents, benchmark, size, key, text, item)
    spans = hits.groupBy(key, "start").agg(F.max("width").alias("width"), F.collect_set("item").alias("items"))
    before = Window.partitionBy(key).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("start") + F.col("width")
    covered = spans.withColumn("reached", F.coalesce(F.max(end).over(before), F.lit(0)))
    found = covered.groupBy(key).agg(
        F.sum(F.greatest(F.lit(0), end - F.greatest("start", "reached"))).alias("n_hit"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"),
    )
    every = documents.select(F.col(key), word_count(joined_words(F.col(text))).alias("n_words"))
    names = F.array_sort(F.transform(F.coalesce("items", F.array().cast("array<long>")), lambda i: i.cast("string")))
    return every.join(found, key, "left").select(
        key,
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"),
    )


def without_contaminated(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, key: str = "doc_id") -> DataFrame:
    """The documents that hold no benchmark window, with all their columns."""
    hit = stored(benchmark_hits(documents, benchmark, size, key).select(key).distinct(), "hits")
    return documents.join(hit, key, "left_anti").select(documents.columns)


def without_spans(documents: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All documents, with the words that are hit taken out: (key, cleaned), where
    ``cleaned`` holds the other words joined by single spaces."""
    hits = benchmark_hits(documents, benchmark, size, key, text).select(key, "start", "width").distinct()
    spans = hits.groupBy(key).agg(F.flatten(F.collect_list(F.sequence("start", F.col("start") + F.col("width") - 1))).alias("hit"))
    words = documents.select(F.col(key), F.split(joined_words(F.col(text)), " ").alias("w")).join(spans, key, "left")
    left = F.array_except(F.sequence(F.lit(0), F.size("w") - 1).cast("array<long>"), F.coalesce("hit", F.array().cast("array<long>")))
    return words.select(key, F.array_join(F.transform(left, lambda i: F.get(F.col("w"), i.cast("int"))), " ").alias("cleaned"))
