"""Chat formatting of reply trees.

A tree's messages know the message that they answer. Root-to-leaf paths are found
by self-joins that double their reach each round: after round k every message knows
what lies 2**k messages above it. A path's score is the sum of its messages' scores;
the best paths of each tree are walked back by the same links and written out as one
conversation each.

The format puts ``<|im_start|>role``, a line end, the text and ``<|im_end|>`` with a
line end around each turn. Texts can't imitate the marks: within them a backslash
separates ``<`` and ``|``, and more backslashes follow one another there, so nothing
is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """``text`` without the marks' first two characters in a row."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The inverse of :func:`escaped`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escaped_role(role: Column) -> Column:
    """A role on one line; percent signs start the codes of what can't stand there."""
    return F.replace(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")), F.lit("<|"), F.lit("%3C|"))


def _unescaped_role(role: Column) -> Column:
    return F.replace(F.replace(F.replace(role, F.lit("%3C"), F.lit("<")), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _up(messages: DataFrame) -> DataFrame:
    """The message above each, in columns to join on."""
    return messages.select(
        F.col("tree").alias("_tree"),
        F.col("id").alias("up"),
        F.col("above").alias("_above"),
        F.col("steps").alias("_steps"),
        F.col("total").alias("_total"),
    )


def _reach(messages: DataFrame) -> list[DataFrame]:
    """For each round the messages with ``above`` (2**round up, null beyond the root), ``steps`` and ``total`` until there."""
    same = F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("above") == F.col("up"))
    levels = [messages]
    most = messages.count().bit_length() + 1
    while not levels[-1].where("above is not null").isEmpty():
        last = levels[-1]
        further = last.join(_up(last), same).select(
            "tree",
            "id",
            F.col("_above").alias("above"),
            (F.col("steps") + F.col("_steps")).alias("steps"),
            (F.col("total") + F.col("_total")).alias("total"),
        )
        # Messages that reach the root already are joined no more.
        levels.append(stored(further.unionByName(last.where("above is null"))))
        if len(levels) > most:
            raise ValueError("messages answer each other in a circle")
    return levels


def best_paths(messages: DataFrame, paths: int = 1) -> DataFrame:
    """``(tree, path, step, id)``: the messages of the ``paths`` best branches of each tree, from the root on.

    ``messages`` has ``tree``, ``id`` (unique in its tree), ``parent`` and ``score``.
    A message whose parent is null or missing starts paths of its own. Null scores
    count as 0. Of equal scores the longer branch is better, then the one with the
    smaller last id. Messages that answer each other in a circle raise ValueError.
    """
    known = messages.select(F.col("tree").alias("_tree"), F.col("id").alias("up"))
    own = stored(
        messages.join(known, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("parent") == F.col("up")), "left").select(
            "tree", "id", F.col("up").alias("above"), F.lit(1).alias("steps"), F.coalesce("score", F.lit(0.0)).cast("double").alias("total")
        )
    )
    levels = _reach(own)
    answered = own.select(F.col("tree").alias("_tree"), F.col("above").alias("up"))
    leaves = levels[-1].join(answered, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("id") == F.col("up")), "left_anti")
    best = Window.partitionBy("tree").orderBy(F.desc("total"), F.desc("steps"), "id")
    found = (
        leaves.withColumn("path", F.row_number().over(best))
        .where(F.col("path") <= paths)
        .select("tree", "path", (F.col("steps") - 1).alias("step"), "id")
    )
    for distance, level in reversed([*enumerate(levels[:-1])]):
        links = level.where("above is not null").select(F.col("tree").alias("_tree"), F.col("id").alias("_id"), "above")
        higher = found.join(links, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("id") == F.col("_id")))
        found = stored(
            found.unionByName(higher.select("tree", "path", (F.col("step") - 2**distance).alias("step"), F.col("above").alias("id")))
        )
    return found


def format_conversations(messages: DataFrame, paths: int = 1, learnt_role: str = "assistant") -> DataFrame:
    """One row ``(tree, path, score, formatted, pieces)`` for each of the best branches of each tree.

    ``messages`` has ``tree``, ``id``, ``parent``, ``role``, ``text`` and ``score``,
    see :func:`best_paths`; null roles and texts count as empty. ``formatted`` is the
    conversation, ``pieces`` the same text cut into ``(text, loss)``: a loss is taken
    on the texts of ``learnt_role``, without the marks around them. A conversation is
    one row, so it must fit into a task's memory.
    """
    texts = messages.select(
        F.col("tree").alias("_tree"),
        F.col("id").alias("_id"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
    turns = best_paths(messages, paths).join(texts, F.col("tree").eqNullSafe(F.col("_tree")) & (F.col("id") == F.col("_id")))
    turn = F.struct(
        "step",
        F.concat(F.lit(START), _escaped_role(F.col("role")), F.lit("\n")).alias("head"),
        escaped(F.col("text")).alias("text"),
        (F.col("role") == learnt_role).alias("loss"),
    )

    def pieces(t: Column) -> Column:
        parts = ((t["head"], F.lit(False)), (t["text"], t["loss"]), (F.lit(END + "\n"), F.lit(False)))
        return F.array(*(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts))

    grouped = turns.groupBy("tree", "path").agg(
        F.sum("score").alias("score"), F.sort_array(F.collect_list(turn)).alias("turns")
    )
    return grouped.select("tree", "path", "score", F.flatten(F.transform("turns", pieces)).alias("pieces")).select(
        "tree", "path", "score", F.array_join(F.transform("pieces", lambda p: p["text"]), "").alias("formatted"), "pieces"
    )


def read_back(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``(role, text)``."""

    def turn(part: Column) -> Column:
        at = F.position(F.lit("\n"), part)
        return F.struct(
            _unescaped_role(F.substring(part, F.lit(1), at - 1)).alias("role"),
            unescaped(F.substring(part, at + 1, F.length(part) - at - len(END) - 1)).alias("text"),
        )

    return F.transform(F.filter(F.split(formatted, r"<\|im_start\|>", -1), lambda _, i: i > 0), turn)


def learnt_text(pieces: Column) -> Column:
    """All text that a loss is taken on, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["loss"]), lambda p: unescaped(p["text"])), "")


def threads(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text): each row answers the one before it.

    Rows are ordered by turn, null first, then by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return turns.select(
        F.col("conv_id").alias("tree"), F.row_number().over(order).alias("id"), "role", "text", F.lit(None).cast("double").alias("score")
    ).withColumn("parent", F.col("id") - 1)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """One row per conversation with digests of what its formatted form holds, read back from it."""
    done = format_conversations(threads(turns))
    told = F.array_join(F.transform(read_back(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return done.select(
        F.col("tree").alias("conv_id"),
        F.size(read_back(F.col("formatted"))).cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length(learnt_text(F.col("pieces"))).cast("long").alias("loss_chars"),
        F.sha2(learnt_text(F.col("pieces")), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
