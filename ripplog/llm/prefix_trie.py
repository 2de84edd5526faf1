"""The trie of conversation beginnings, measured by an Euler tour.

Conversations that begin alike share their first turns, so a model that keeps what it has read needs these only
once. Each distinct beginning of ``depth`` turns is a node; the root is the empty beginning. Conversations that start
with a node's turns are its members.

A tour through the trie enters and leaves each node once: into its first child, from one child to the next, and from
the last back up. These arcs form one linked list, which ``list_ranking`` sums in many tasks. What lies below a node
is the difference between the sums at its two arcs, however deep or wide the trie is.

A node is found by the checksums of its turns (128 bits) and named by its smallest member and its depth. Null roles
and texts count as empty. Rows with a null conversation are left out. Conversations without turns are members of the
root. Without any conversation there are no nodes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ripplog.llm.list_ranking import suffix_sums
from ripplog.operators.ordered import offset_bucket, with_next, with_running_sums
from ripplog.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
PARTS = ["p0", "p1", "p2", "p3"]


def no_turns() -> Column:
    """The checksums of an empty beginning."""
    return F.struct(*(F.lit(0).cast("bigint").alias(p) for p in PARTS))


def beginnings(turns: DataFrame) -> DataFrame:
    """For each turn, the checksums of its conversation up to it (``key``) and up to the turn before (``before``).

    ``turns`` has ``conv_id``, ``depth`` (1 for the first turn, without gaps), ``role`` and ``text``. The checksums
    are sums over the turns, so a very long conversation is summed in blocks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat_ws("\n", F.col("depth").cast("string"), F.length(role).cast("string"), role, text))
    rows = turns.filter(F.col("conv_id").isNotNull()).select("conv_id", "depth", F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"), digest.alias("digest"))
    own = {p: F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("bigint") for i, p in enumerate(PARTS)}
    rows = rows.select("conv_id", "depth", "words", *(column.alias(f"own_{p}") for p, column in own.items()))
    summed = with_running_sums(rows, ["conv_id"], ["depth"], {p: F.col(f"own_{p}") for p in PARTS}, offset_bucket(F.col("depth"), 4096))
    return summed.select(
        "conv_id", "depth", "words", F.struct(*PARTS).alias("key"), F.struct(*((F.col(p) - F.col(f"own_{p}")).alias(p) for p in PARTS)).alias("before"))


def trie_nodes(begun: DataFrame, conversations: DataFrame) -> DataFrame:
    """All nodes with a number (``node``), their members, the words of their last turn and their parent's number and name."""
    root = conversations.filter(F.col("conv_id").isNotNull()).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).filter("n_convs > 0")
    root = root.select(
        F.lit(0).cast("bigint").alias("depth"), no_turns().alias("key"), "conv_id", "n_convs", F.lit(0).cast("bigint").alias("words"),
        F.lit(None).cast(begun.schema["before"].dataType).alias("before"))
    found = begun.groupBy(F.col("depth").cast("bigint").alias("depth"), "key").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.first("words").alias("words"), F.first("before").alias("before"))
    nodes = materialize(found.unionByName(root).withColumn("node", F.monotonically_increasing_id()))
    above = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key").alias("before"), F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(above, ["depth", "before"], "left").select("node", "depth", "key", "conv_id", "n_convs", "words", "parent", "parent_conv_id")


def euler_tour(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The arcs of the tour, and each parent's number of children.

    Arc ``2 * node`` enters a node and ``2 * node + 1`` leaves it; ``after`` is the next arc (-1: none). Children follow by conversation.
    """
    below = nodes.filter(F.col("parent").isNotNull()).select("parent", "conv_id", "node")
    families = below.groupBy("parent").agg(F.min(F.struct("conv_id", "node"))["node"].alias("eldest"), F.count("*").alias("n_children"))
    siblings = with_next(below, ["parent"], ["conv_id"], ["node"], offset_bucket(F.col("conv_id"), 1 << 16)).select("node", F.col("next_node").alias("sibling"))
    linked = nodes.join(families.withColumnRenamed("parent", "node"), "node", "left").join(siblings, "node", "left")
    enter, leave = 2 * F.col("node"), 2 * F.col("node") + 1
    arcs = F.array(
        F.struct(enter.alias("node"), F.coalesce(2 * F.col("eldest"), leave).alias("after"), F.col("eldest").isNull().cast("bigint").alias("leaves"),
                 ((F.col("n_convs") - 1) * F.col("words")).alias("saved")),
        F.struct(leave.alias("node"), F.coalesce(2 * F.col("sibling"), 2 * F.col("parent") + 1, F.lit(-1)).alias("after"),
                 F.lit(0).cast("bigint").alias("leaves"), F.lit(0).cast("bigint").alias("saved")))
    return linked.select("conv_id", "depth", F.explode(arcs).alias("arc")).select("conv_id", "depth", "arc.*"), families.select(F.col("parent").alias("node"), "n_children")


def measure(nodes: DataFrame) -> DataFrame:
    """Each node with its children, and the leaves and saved words of everything from it down.

    Of each turn that several conversations share, all but one reading is saved.
    """
    nodes = materialize(nodes)
    arcs, families = euler_tour(nodes)
    sums = suffix_sums(materialize(arcs), ["leaves", "saved"], ["conv_id", "depth"])
    sign = F.when(F.col("node") % 2 == 0, 1).otherwise(-1)
    below = sums.groupBy(F.shiftright("node", 1).alias("node")).agg(
        F.sum(sign * F.col("leaves")).alias("n_leaves"), F.sum(sign * F.col("saved")).alias("saved_tokens"))
    return nodes.join(below, "node").join(families, "node", "left").select(
        "node", "key", "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens")


def endings(begun: DataFrame, conversations: DataFrame, nodes: DataFrame) -> DataFrame:
    """The ``node`` at which each conversation ends."""
    last = begun.groupBy("conv_id").agg(F.max(F.struct(F.col("depth").cast("bigint").alias("depth"), "key")).alias("last"))
    start = F.struct(F.lit(0).cast("bigint").alias("depth"), no_turns().alias("key"))
    ended = conversations.select("conv_id").filter("conv_id is not null").join(last, "conv_id", "left").select("conv_id", F.coalesce("last", start).alias("last"))
    return ended.select("conv_id", "last.*").join(nodes.select("node", "depth", "key"), ["depth", "key"]).select("conv_id", "node")
