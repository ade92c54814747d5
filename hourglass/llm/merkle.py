"""A Merkle manifest: one digest that stands for a whole table, and for every row a short proof that it belongs to it.

Rows are leaves of a tree per source, in order of their ids; every three neighbours are hashed into one node until one is left, and the
sources' roots give the table's root in the same way. Leaves are dealt into aligned blocks, and each task hashes its own blocks.
The blocks then trade in a butterfly: in round r, blocks whose numbers differ only in their r-th digit to base 3 send each other the nodes
above them, and each hashes the common parent for itself. After the last round every block knows the root and the siblings on its way
there, so proofs are finished where the leaves are, and nothing is passed down again.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourglass.llm.positions import with_positions

FANOUT = 3

PROOF = "array<struct<before: string, after: string>>"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row in hex: each value as its count of UTF-8 bytes, a colon and its text, or ``-`` if null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    return F.aggregate(proof, leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def siblings_digest(proof: Column) -> Column:
    """SHA-256 of all siblings in a proof, from the leaf's to the root's."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)


def _levels(leaves: list[str], whole: bool, height: int) -> list[list[str]]:
    """Nodes from the leaves up: to a whole tree's root, or to the node above a full block of this height."""
    levels = [leaves]
    while len(levels[-1]) > 1 if whole else len(levels) <= height:
        nodes = levels[-1]
        levels.append([sha256("".join(nodes[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(nodes), FANOUT)])
    return levels


def _paths(levels: list[list[str]]) -> list[list[dict[str, str]]]:
    """For each leaf, its siblings level by level."""
    paths: list[list[dict[str, str]]] = [[]]
    for nodes in reversed(levels[:-1]):
        runs = [nodes[i - i % FANOUT : i - i % FANOUT + FANOUT] for i in range(len(nodes))]
        own = [{"before": "".join(run[: i % FANOUT]), "after": "".join(run[i % FANOUT + 1 :])} for i, run in enumerate(runs)]
        paths = [[level, *paths[i // FANOUT]] for i, level in enumerate(own)]
    return paths


def _in_blocks(leaves: DataFrame, height: int) -> DataFrame:
    """Leaves (tree, place, leaves, ...) with the number of their block and the count of the tree's blocks."""
    size = FANOUT**height
    return leaves.withColumn("block", F.floor(F.col("place") / size)).withColumn("blocks", F.ceil(F.col("leaves") / size)).drop("leaves")


def _block_nodes(leaves: DataFrame, height: int) -> DataFrame:
    """(tree, block, blocks, node): the node above each block."""

    def top(block: pd.DataFrame) -> pd.DataFrame:
        digests = block.sort_values("place").leaf.tolist()
        return block.iloc[:1][["tree", "block", "blocks"]].assign(node=_levels(digests, block.blocks.iloc[0] == 1, height)[-1][0])

    return leaves.groupBy("tree", "block").applyInPandas(top, "tree string, block long, blocks long, node string")


def _trade(blocks: DataFrame) -> DataFrame:
    """(tree, block, node, path) for blocks (tree, block, blocks, node): each tree's root, and the siblings from the block's node to it."""
    most = blocks.agg(F.max("blocks")).first()[0] or 0
    state = blocks.withColumn("path", F.array().cast(PROOF))
    width = 1  # blocks under each node
    while width < most:
        digit = F.floor(F.col("block") / width)
        state = state.withColumn("at", digit).withColumn("lane", F.col("block") % width)
        # A tree's last node may have fewer blocks than its siblings, which then each serve several of their partners.
        under = F.least(F.lit(width), F.col("blocks") - F.col("at") * width)
        sent = state.withColumn("to", F.explode(F.sequence("lane", F.lit(width - 1).cast("long"), under.cast("long"))))
        partners = Window.partitionBy("tree", F.floor(F.col("at") / FANOUT), "to")
        met = sent.withColumn("run", F.sort_array(F.collect_list(F.struct("at", "node")).over(partners))).filter("to = lane")
        join = lambda keep: F.array_join(F.transform(F.filter("run", keep), lambda x: x["node"]), "")
        siblings = F.struct(join(lambda x: x["at"] < F.col("at")).alias("before"), join(lambda x: x["at"] > F.col("at")).alias("after"))
        more = F.col("blocks") > width
        state = met.select(
            "tree",
            "block",
            "blocks",
            F.when(more, F.sha2(join(lambda x: F.lit(True)), 256)).otherwise(F.col("node")).alias("node"),
            F.when(more, F.concat("path", F.array(siblings))).otherwise(F.col("path")).alias("path"),
        )
        width *= FANOUT
    return state.select("tree", "block", "node", "path").checkpoint()


def _prove(leaves: DataFrame, blocks: DataFrame, height: int) -> DataFrame:
    """Leaves with their whole proofs, from blocks (tree, block, subroot, node, path)."""

    def finish(block: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("place")
        above = [{"before": level["before"], "after": level["after"]} for level in known.path.iloc[0]]
        paths = _paths(_levels(block.leaf.tolist(), block.blocks.iloc[0] == 1, height))
        out = block[["tree", "id", "leaf", "claimed"]].assign(subroot=known.subroot.iloc[0], root=known.node.iloc[0])
        return out.assign(proof=[path + above for path in paths])

    schema = f"tree string, id {leaves.schema['id'].dataType.simpleString()}, leaf string, claimed string, subroot string, root string, proof {PROOF}"
    return leaves.groupBy("tree", "block").cogroup(blocks.groupBy("tree", "block")).applyInPandas(finish, schema)


def manifest(documents: DataFrame, claimed: Column | None = None, height: int = 7) -> DataFrame:
    """(doc_id, leaf, claimed, subroot, root, proof) for every document.

    A leaf is the digest of doc_id, source, lang, n_chars and text. ``claimed`` is one more digest per row to carry along, such as that of
    a copy which is to be checked. Documents without a source come first, as a source of their own. Repeated rows are leaves of their own
    next to each other; rows of one id are ordered by their digests. An empty table gives no rows. Other columns are not read.
    A task hashes blocks of 3**height leaves.
    """
    own = row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")])
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))  # keeps the order of sources, null first
    rows = documents.select(tree.alias("tree"), F.col("doc_id").alias("id"), own.alias("leaf"), (own if claimed is None else claimed).alias("claimed"))
    placed = with_positions(rows, ["tree", "id", "leaf"]).drop("before")
    sizes = placed.groupBy("tree").agg(F.min("position").alias("first"), F.count("*").alias("leaves"))
    leaves = _in_blocks(placed.join(sizes, "tree").withColumn("place", F.col("position") - F.col("first")).drop("position", "first"), height)
    blocks = _trade(_block_nodes(leaves, height)).withColumnRenamed("node", "subroot")

    roots = with_positions(blocks.filter("block = 0").select(F.col("tree").alias("id"), F.col("subroot").alias("leaf")), ["id"])
    top = _in_blocks(
        roots.select(F.lit("").alias("tree"), "id", "leaf", F.lit("").alias("claimed"), F.col("position").alias("place"), F.lit(roots.count()).alias("leaves")), height
    )
    above = _prove(top, _trade(_block_nodes(top, height)).withColumn("subroot", F.col("node")), height).select(
        F.col("id").alias("tree"), F.col("root").alias("node"), F.col("proof").alias("above")
    )
    known = blocks.join(above, "tree").withColumn("path", F.concat("path", "above")).drop("above")
    return _prove(leaves, known, height).select(F.col("id").alias("doc_id"), "leaf", "claimed", "subroot", "root", "proof")
