"""Conversations from reply trees, formatted for training.

A tree of replies holds one conversation for each path from its root to a leaf. Paths are
found by self-joins that double how far each message knows its way up, so a
conversation of n turns takes about log n joins. A message knows only one other at a time; the messages of a
path are rows, gathered for its text alone. The branches of a tree are ranked by score, and each chosen one becomes a text:

    <|im_start|>role
    text<|im_end|>

Inside roles and texts a backslash is doubled and put into every `<|`, so only the
template's own marks look like marks, and reading turns back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from txnaudit.llm.storage import release, store

START, END = "<|im_start|>", "<|im_end|>\n"
#: Characters of the blocks in which long texts are read.
BLOCK = 4096


def escape(text: Column) -> Column:
    """Text in which no control string can begin; null counts as empty."""
    return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def _escape_role(role: Column) -> Column:
    """A role also stays on its line."""
    return F.replace(escape(role), F.lit("\n"), F.lit("\\n"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.regexp_replace(role, r"(?<!\\)((?:\\\\)*+)\\n", "$1\n"))


def _named(messages: DataFrame) -> DataFrame:
    """Trees named by a struct, which joins match where the id in it is null too."""
    return messages.withColumn("tree_id", F.struct("tree_id"))


def _paths(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The leaves as (tree_id, leaf_id, score), and each one's messages up to the root as (tree_id, leaf_id, node_id, height)."""
    nodes = _named(messages).select("tree_id", "node_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score"))
    parents = nodes.select("tree_id", F.col("node_id").alias("parent_id"), F.lit(True).alias("there")).distinct()
    ways = nodes.join(parents, ["tree_id", "parent_id"], "left").select(
        "tree_id", "node_id", F.when(F.col("there"), F.col("parent_id")).alias("up"), "score")
    answered = nodes.where("parent_id is not null").select("tree_id", F.col("parent_id").alias("node_id")).distinct()
    longest = nodes.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    ways = store(ways, "chat-ways")
    leaves = ways.join(answered, ["tree_id", "node_id"], "left_anti").select("tree_id", F.col("node_id").alias("leaf_id"), "node_id", F.lit(0).alias("height"))
    members = store(leaves, "chat-members")
    for k in range(int(longest).bit_length()):
        if ways.where("up is not null").isEmpty():
            break
        above = members.join(ways.where("up is not null"), ["tree_id", "node_id"]).select(
            "tree_id", "leaf_id", F.col("up").alias("node_id"), (F.col("height") + 2 ** k).alias("height"))
        more = store(members.unionByName(above), "chat-members")
        further = ways.select("tree_id", F.col("node_id").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"))
        longer = store(ways.join(further, ["tree_id", "up"], "left").select(
            "tree_id", "node_id", F.col("next").alias("up"), (F.col("score") + F.coalesce("more", F.lit(0.0))).alias("score")), "chat-ways")
        release(members, ways)
        members, ways = more, longer
    rooted = ways.where("up is null").select("tree_id", F.col("node_id").alias("leaf_id"), "score")
    return rooted.join(members.where("height = 0").select("tree_id", "leaf_id"), ["tree_id", "leaf_id"], "left_semi"), members


def branches(messages: DataFrame) -> DataFrame:
    """(tree_id, leaf_id, path, score): the messages from the root to each leaf, and their scores' sum.

    messages has tree_id, node_id (unique in its tree), parent_id and score. A message whose
    parent is null or absent is a root. Messages that lead round in a circle have no root and are in no branch.
    """
    leaves, members = _paths(messages)
    paths = members.groupBy("tree_id", "leaf_id").agg(F.sort_array(F.collect_list(F.struct("height", "node_id")), False).alias("path"))
    return leaves.join(paths, ["tree_id", "leaf_id"]).select("tree_id.tree_id", "leaf_id", F.col("path.node_id").alias("path"), "score")


def format_branches(messages: DataFrame, best: int | None = None) -> DataFrame:
    """One formatted conversation for each branch of each tree, or for the `best` ones of each.

    messages has tree_id, node_id, parent_id (long), score, role and text; those without a tree_id form one tree. Returns tree_id,
    leaf_id, rank (1 for the highest score, ties to the smaller leaf_id), score, formatted, and loss: where the texts
    of the role `assistant` lie, as starts from 0 and lengths in characters. Work grows with the length of the texts,
    so a conversation may have any number of turns whose text fits into a row.
    """
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id"))
    leaves, members = _paths(messages)
    chosen = leaves.withColumn("rank", rank)
    if best is not None:
        chosen = chosen.where(F.col("rank") <= best)
    turns = chosen.select("tree_id", "leaf_id", "rank", F.col("score").alias("total")).join(members, ["tree_id", "leaf_id"]).join(
        _named(messages).select("tree_id", "node_id", "role", "text"), ["tree_id", "node_id"])
    head, body = F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n")), escape(F.col("text"))
    turns = turns.select("tree_id", "leaf_id", "rank", "total", (-F.col("height")).alias("turn"), F.concat(head, body, F.lit(END)).alias("part"), F.length(head).alias("head"), F.length(body).alias("length"), (F.col("role") == "assistant").alias("loss"))
    ahead = Window.partitionBy("tree_id", "leaf_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, -1)
    turns = turns.withColumn("start", F.coalesce(F.sum(F.length("part")).over(ahead), F.lit(0)) + F.col("head"))
    rows = turns.groupBy("tree_id", "leaf_id", "rank", F.col("total").alias("score")).agg(
        F.array_sort(F.collect_list(F.struct("turn", "part", "start", F.col("length").cast("long").alias("length"), "loss"))).alias("turns"))
    mask = F.transform(F.filter("turns", lambda t: t["loss"]), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
    return rows.select("tree_id.tree_id", "leaf_id", "rank", "score", F.array_join(F.transform("turns", lambda t: t["part"]), "").alias("formatted"), mask.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as role and text."""
    parts = F.split(formatted, r"<\|im_start\|>")
    header = lambda part: F.substring_index(part, "\n", 1)
    body = lambda part: F.substring(part, F.length(header(part)) + 2, F.length(part) - F.length(header(part)) - 1 - len(END))
    return F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), lambda part: F.struct(_unescape_role(header(part)).alias("role"), unescape(body(part)).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, in order.

    The text is first cut into blocks, as finding a place in a long text means reading all before it.
    """
    block = lambda at: F.floor(at / BLOCK).cast("int")
    blocks = F.regexp_extract_all(formatted, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))

    def learnt(text: Column) -> Column:
        around = lambda s: F.array_join(F.slice(text, block(s["start"]) + 1, block(s["start"] + s["length"]) - block(s["start"]) + 1), "")
        return F.array_join(F.transform(loss, lambda s: unescape(F.substring(around(s), (s["start"] % BLOCK + 1).cast("int"), s["length"].cast("int")))), "")

    return F.element_at(F.transform(F.array(blocks), learnt), 1)


def as_chain(conversations: DataFrame) -> DataFrame:
    """Turns in a row as a tree in which each replies to the one before.

    conversations has conv_id, turn, role and text. Rows of equal turn follow each other by role and text; null turns come last.
    Rows without a conv_id form one conversation.
    """
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")).cast("long")
    return conversations.select(F.col("conv_id").alias("tree_id"), number.alias("node_id"), F.when(number > 1, number - 1).alias("parent_id"), F.lit(0.0).alias("score"), "role", "text")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format whole conversations and describe what can be read back from the texts.

    Returns conv_id, n_turns, turns_sha256 (role and text, each with a line end, turn by turn), loss_chars and loss_sha256
    (the text under the loss mask) and formatted_chars.
    """
    done = format_branches(as_chain(conversations)).withColumn("turns", read_turns(F.col("formatted"))).withColumn("learnt", read_loss(F.col("formatted"), F.col("loss")))
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda text: F.sha2(F.encode(text, "UTF-8"), 256)
    return done.select(F.col("tree_id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), digest(joined).alias("turns_sha256"),
                       F.length("learnt").cast("long").alias("loss_chars"), digest(F.col("learnt")).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
