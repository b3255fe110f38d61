"""Format the best branches of reply trees as chat texts, in built-in expressions only.

Messages name the message they reply to. Iterative self-joins find every branch from its root
to a leaf: each round joins the links with themselves, so a message that knew its n-th ancestor
then knows its 2n-th, and a branch of any length takes about log2(length) rounds. Only links
take part; texts are read once the branches are chosen, by their mean score.

A turn is written as ``<turn>role<turn:>text</turn>`` and a line feed. Where a role or text holds
the start of such a mark itself, a backslash is put after its ``<`` (one more, if some are there
already), so marks stay unique and :func:`turns_of` restores every text exactly.

A message whose parent is missing starts a branch. Messages that reply to each other in a loop
have no root and are left out, with all replies to them. Rows that share an id stand one after
the other in the order of role and text. Null roles and texts count as empty, null scores as 0,
and rows without an id take no part. Further columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from harmonia.llm.shared import stored

OPEN, BODY, CLOSE = "<turn>", "<turn:>", "</turn>\n"
TURN = rf"(?s){OPEN}(.*?){BODY}(.*?){CLOSE}"
LEARNT_ROLE = "assistant"


def guarded(text: Column) -> Column:
    """Text in which no mark of the format occurs."""
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unguarded(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def turns_of(formatted: Column) -> Column:
    """The (role, text) turns of a formatted conversation, as they were before formatting."""
    part = lambda i: F.transform(F.regexp_extract_all(formatted, F.lit(TURN), F.lit(i)), unguarded)
    return F.arrays_zip(part(1).alias("role"), part(2).alias("text"))


def learnt_texts(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(loss, lambda s: unguarded(F.substr(formatted, s["start"] + 1, s["end"] - s["start"])))


def chain_links(turns: DataFrame, tree: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Links of plain conversations, in which every turn replies to the one before it."""
    own = turns.select(F.col(tree).alias("tree"), F.col(turn).alias("turn"), turn_id(turn).alias("message")).distinct()
    before = F.lag("message").over(Window.partitionBy("tree").orderBy("turn"))
    return own.select("tree", "message", before.alias("parent"), F.lit(0.0).alias("score"))


def turn_id(turn: str) -> Column:
    """A turn number as a message id; a null turn has one too."""
    return F.coalesce(F.col(turn).cast("string"), F.lit(""))


def ancestors(messages: DataFrame) -> list[DataFrame]:
    """Stored tables (tree, message, up, gained), where the n-th holds the messages that have a
    2^n-th ancestor ``up``, with the scores of all ancestors up to it. Each is smaller than the
    one before it; the last is empty, or holds what loops and replies to loops are left."""
    above = messages.select(F.col("tree").alias("t"), F.col("message").alias("up"), F.col("score").alias("gained"))
    parents = messages.join(above, (F.col("tree") == F.col("t")) & (F.col("parent") == F.col("up")))
    tables = [stored(parents.select("tree", "message", "up", "gained"), "reply-links")]
    before, count = None, tables[0].count()
    while count and count != before:
        now = tables[-1]
        further = now.select(F.col("tree").alias("t"), F.col("message").alias("m"), F.col("up").alias("next"), F.col("gained").alias("more"))
        doubled = now.join(further, (F.col("tree") == F.col("t")) & (F.col("up") == F.col("m")))
        tables.append(stored(doubled.select("tree", "message", F.col("next").alias("up"), (F.col("gained") + F.col("more")).alias("gained")), "reply-links"))
        before, count = count, tables[-1].count()
    return tables


def climb(starts: DataFrame, tables: list[DataFrame], step: Callable[[DataFrame, int], DataFrame]) -> DataFrame:
    """Take rows from their message to its root by falling powers of two. ``top`` is the highest
    power a row can use; it joins no table above that. ``step`` gets the rows and the distance."""
    moved = starts.where(F.col("top") == len(tables) - 2)
    for n in reversed(range(len(tables) - 1)):
        moved = step(moved.join(tables[n], ["tree", "message"], "left"), 2**n)
        moved = moved.unionByName(starts.where(F.col("top") == n - 1))
    return moved


def best_branches(links: DataFrame, branches: int = 1) -> DataFrame:
    """(tree, branch, message, place): the messages of each tree's best branches.

    ``links`` holds (tree, message, parent, score). Branches are numbered from 1 by falling mean
    score, then by the id of their leaf; places count down to 0 at the leaf.
    """
    score = F.max(F.coalesce("score", F.lit(0.0))).alias("score")
    messages = links.where(F.col("message").isNotNull()).groupBy("tree", "message").agg(F.min("parent").alias("parent"), score)
    tables = ancestors(messages)
    replied = tables[0].select("tree", F.col("up").alias("message"))
    leaves = messages.join(replied, ["tree", "message"], "left_anti").join(tables[-1], ["tree", "message"], "left_anti")
    reach = tables[0].selectExpr("tree", "message", "0 AS top")
    for n in range(1, len(tables) - 1):
        reach = reach.unionAll(tables[n].selectExpr("tree", "message", f"{n} AS top"))
    tops = reach.groupBy("tree", "message").agg(F.max("top").alias("top"))
    starts = leaves.join(tops, ["tree", "message"], "left").select(
        "tree", "message", F.coalesce("top", F.lit(-1)).alias("top"), F.col("message").alias("leaf"), "score", F.lit(1).cast("long").alias("length")
    )
    starts = stored(starts, "reply-leaves")

    def add_up(rows: DataFrame, distance: int) -> DataFrame:
        moves = F.col("up").isNotNull()
        total = F.col("score") + F.coalesce("gained", F.lit(0.0))
        length = F.col("length") + F.when(moves, distance).otherwise(0)
        return rows.select("tree", F.coalesce("up", "message").alias("message"), "top", "leaf", total.alias("score"), length.alias("length"))

    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc(F.col("score") / F.col("length")), "leaf"))
    best = climb(starts, tables, add_up).withColumn("branch", rank).where(F.col("branch") <= branches)
    chosen = stored(best.select("tree", F.col("leaf").alias("message"), "top", "branch", F.lit(0).cast("long").alias("place")), "reply-branches")

    def keep_both(rows: DataFrame, distance: int) -> DataFrame:
        """Every distance is one sum of powers of two, so each ancestor is reached exactly once."""
        here, above = F.struct("message", "place"), F.struct(F.col("up").alias("message"), (F.col("place") + distance).alias("place"))
        both = F.when(F.col("up").isNull(), F.array(here)).otherwise(F.array(here, above))
        return rows.select("tree", "top", "branch", F.inline(both))

    return climb(chosen, tables, keep_both).drop("top")


def format_branches(messages: DataFrame, branches: DataFrame) -> DataFrame:
    """(tree, branch, formatted, loss): one chat text per branch.

    ``messages`` holds (tree, message, role, text). ``loss`` lists the (start, end) places, in
    characters, of the texts a model should learn to write: those of the assistant.
    """
    clean = lambda c: guarded(F.coalesce(c, F.lit("")))
    rows = messages.select("tree", "message", clean("role").alias("role"), clean("text").alias("text")).join(branches, ["tree", "message"])
    rows = rows.withColumn("turn", F.concat(F.lit(OPEN), "role", F.lit(BODY), "text", F.lit(CLOSE)))
    order = Window.partitionBy("tree", "branch").orderBy(F.desc("place"), "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    end = F.col("until") - len(CLOSE)
    span = F.struct((end - F.length("text")).alias("start"), end.alias("end"))
    placed = rows.withColumn("until", F.sum(F.length("turn")).over(order)).select(
        "tree", "branch", "until", "turn", F.when(F.col("role") == LEARNT_ROLE, span).alias("span")
    )
    whole = placed.groupBy("tree", "branch").agg(F.array_sort(F.collect_list(F.struct("until", "turn"))).alias("turns"), F.array_sort(F.collect_list("span")).alias("loss"))
    return whole.select("tree", "branch", F.array_join("turns.turn", "").alias("formatted"), "loss")
