"""Merkle manifest of a dataset: a digest of every row, one of the whole, and the proof that ties them.

Rows are leaves, in order of their id within each branch (such as a language). Runs of
consecutive nodes are hashed into a parent until one is left, first in every branch,
then over the branches. At each level a parent's children are spread into as many
columns as it has slots, by conditional aggregates: hashing the columns together gives
the parent, and leaving out a row's own slot gives its siblings.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.llm.components import written

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Nodes of a block at most. All levels within a block need one shuffle together.
BLOCK_NODES = 1024
_DIGEST_CHARS = 64


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of some texts put together; null parts add nothing."""
    return F.sha2(F.concat_ws("", *parts), 256)


def row_digest(fields: Sequence[str | Column] = FIELDS) -> Column:
    """Digest of a row's fields, each with its length in bytes so that none can run into the next; null is '-'."""
    texts = [(F.col(field) if isinstance(field, str) else field).cast("string") for field in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts])


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to; it equals the manifest's if the row is unchanged."""
    def up(node: Column, step: Column) -> Column:
        before = step["slot"] * _DIGEST_CHARS
        return digest(F.substring(step["siblings"], F.lit(1), before), node, F.substring(step["siblings"], before + 1, F.length(step["siblings"])))
    return F.aggregate(proof, leaf, up)


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, from the leaf's up to the root's."""
    return digest(F.array_join(F.transform(proof, lambda step: step["siblings"]), ""))


def _placed(spark: SparkSession, rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add each row's ``place`` in its branch in the given order, from 0, and the branch's ``total``.

    The sorted table is written first, so that places stay the same whenever it is read.
    """
    key = ["_branch", *order]
    rows = rows.repartitionByRange(*key).sortWithinPartitions(*key).withColumn("_row", F.monotonically_increasing_id())
    rows = written(spark, rows.withColumn("_part", F.shiftright("_row", 33)), "ordered-nodes")
    parts = rows.groupBy("_branch", "_part").agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    branch = Window.partitionBy("_branch")
    before = F.sum("_n").over(branch.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("_branch", "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(branch).alias("_total"))
    return rows.join(parts, ["_branch", "_part"]).withColumn("_place", F.col("_row") + F.col("_shift")).drop("_row", "_part", "_shift")


def _climbed(nodes: DataFrame, fanout: int, levels: int) -> DataFrame:
    """Replace each node's digest by that of its ancestor some levels up, or of its branch; add the steps to it as ``_proof``.

    All windows hold the same block of neighbours, so the rows are shuffled once.
    """
    nodes = nodes.withColumn("_block", F.expr(f"_place div {fanout ** levels}"))
    steps = []
    for level in range(levels):
        width = fanout ** level
        nodes = nodes.withColumn("_parent", F.expr(f"_place div {width * fanout}")).withColumn("_slot", F.expr(f"cast(_place div {width} % {fanout} as int)"))
        run = Window.partitionBy("_branch", "_block", "_parent")
        nodes = nodes.withColumns({f"_child{slot}": F.max(F.when(F.col("_slot") == slot, F.col("_node"))).over(run) for slot in range(fanout)})
        children = [F.col(f"_child{slot}") for slot in range(fanout)]
        siblings = F.concat_ws("", *[F.when(F.col("_slot") != slot, child) for slot, child in enumerate(children)])
        several = F.col("_total") > width  # else the branch has come down to one node
        steps.append(f"_step{level}")
        nodes = nodes.withColumns({steps[-1]: F.when(several, F.struct(F.col("_slot").alias("slot"), siblings.alias("siblings"))),
                                   "_node": F.when(several, digest(*children)).otherwise(F.col("_node"))})
    nodes = nodes.withColumn("_proof", F.array_compact(F.array(*steps)))
    return nodes.drop("_parent", "_slot", *[f"_child{slot}" for slot in range(fanout)], *steps)


def _proven(spark: SparkSession, nodes: DataFrame, most: int, fanout: int, levels: int, over_branches: bool) -> DataFrame:
    """Add every node's ``_subroot``, ``_root`` and ``_proof``; ``most`` is the size of the largest branch.

    Blocks are hashed on their own; their tops are the nodes of the next round. When
    every branch has one block, the branches' own roots form the last tree.
    """
    nodes = written(spark, _climbed(nodes, fanout, levels), "hashed-blocks")
    span = fanout ** levels
    if most > span:
        tops = nodes.where(F.col("_place") % span == 0).select("_branch", F.col("_block").alias("_place"), F.expr(f"(_total + {span - 1}) div {span}").alias("_total"), "_node")
        upper = _proven(spark, tops, -(-most // span), fanout, levels, over_branches)
        upper = upper.select("_branch", F.col("_place").alias("_block"), "_subroot", "_root", F.col("_proof").alias("_rest"))
        nodes = nodes.join(upper, ["_branch", "_block"])
    elif over_branches:
        tops = nodes.where("_place = 0").select(F.lit("").alias("_branch"), F.col("_branch").alias("_name"), "_node")
        tops = _placed(spark, tops, ["_name"])
        upper = _proven(spark, tops, tops.count(), fanout, levels, False)
        upper = upper.select(F.col("_name").alias("_branch"), "_root", F.col("_proof").alias("_rest"))
        nodes = nodes.withColumn("_subroot", F.col("_node")).join(upper, "_branch")
    else:
        return nodes.withColumns({"_subroot": F.col("_node"), "_root": F.col("_node")}).drop("_node")
    return nodes.withColumn("_proof", F.concat("_proof", "_rest")).drop("_rest", "_node", "_block")


def manifest(spark: SparkSession, docs: DataFrame, fields: Sequence[str] = FIELDS, key: str = "doc_id", branch: str = "lang",
             carry: Sequence[str] = (), fanout: int = 2, block_nodes: int = BLOCK_NODES) -> DataFrame:
    """A row per row of ``docs``: its key, leaf, subroot (of its branch), root and proof, and the columns to ``carry``.

    A proof lists, from the leaf upwards, the row's slot among its parent's children and
    the digests of the others, which may be none. Leaves stand in order of key, null
    first, then of digest, so equal rows are interchangeable; null is a branch of its
    own, before all others. An empty table has no root and gives no rows. Other columns
    are ignored.
    """
    # A sign before each name keeps the null branch apart from an empty name, and first.
    names = F.coalesce(F.concat(F.lit("+"), F.col(branch).cast("string")), F.lit(""))
    leaves = docs.select(names.alias("_branch"), F.col(key).alias("_key"), row_digest(fields).alias("_leaf"), *[F.col(name).alias(f"_kept_{name}") for name in carry])
    leaves = _placed(spark, leaves, ["_key", "_leaf"]).withColumn("_node", F.col("_leaf"))
    most = leaves.agg(F.max("_total")).first()[0] or 0
    levels = 1
    while fanout ** (levels + 1) <= block_nodes:
        levels += 1
    found = _proven(spark, leaves, most, fanout, levels, True)
    return found.select(F.col("_key").alias(key), F.col("_leaf").alias("leaf"), F.col("_subroot").alias("subroot"), F.col("_root").alias("root"),
                        F.col("_proof").alias("proof"), *[F.col(f"_kept_{name}").alias(name) for name in carry])
