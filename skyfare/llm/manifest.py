"""A tree of hashes over a table of documents, to prove later that a document is unchanged.

Every document is a leaf: the hash of its fields.  Within a source, leaves stand
in the order of their keys.  Every three neighbours are hashed to one parent,
level by level, until one hash is left for the source; the hashes of all
sources, in the order of their names, are joined to the root in the same way.
A document with the hashes beside its path gives the root again, so a single
document can be checked against one short value without reading any other.

Positions come from a table sorted by range over all tasks, so a source of any
size is spread over many of them.  Blocks of 3^7 neighbours then grow seven
levels with window functions over one arrangement of the rows: a node stays in
the row of its first leaf, and ``lag`` and ``lead`` at a fixed distance find the
nodes beside it.  The tops of the blocks are the leaves of the next round, a
2,187th in number.  All of it is built-in SQL, and texts never move.

Missing values are told apart from empty ones, and a missing source from one
without a name.  Documents without a key come first; repeated rows are leaves
of their own, ordered by their hashes.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyfare.llm.tables import saved

#: Neighbours hashed to one parent, and levels that are grown within one block of rows.
RUN, LEVELS = 3, 7
BLOCK = RUN**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_hash(*fields: Column) -> Column:
    """SHA-256 of the fields, each with its length in bytes; a missing one is a dash."""
    texts = [field.cast("string") for field in fields]
    parts = [F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf gives with the hashes beside its path."""
    return F.aggregate(path, leaf, lambda node, beside: F.sha2(F.concat(beside["left"], node, beside["right"]), 256))


def path_hash(path: Column) -> Column:
    """One hash for all hashes beside a path, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda beside: F.concat(beside["left"], beside["right"])), ""), 256)


def _positions(rows: DataFrame) -> tuple[DataFrame, int]:
    """Add ``at``, the position within ``tree`` by ``key`` and ``node``, and ``n``, the rows of the tree.

    Each task numbers the rows of its own range; what the ranges before it hold
    of the same tree is added afterwards.  Also returns the largest ``n``.
    """
    order = ["tree", "key", "node"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = saved(ordered.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "ordered")
    ranges = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part")) - F.col("rows") - F.col("first")
    ranges = saved(ranges.select("tree", "part", before.alias("shift"), F.sum("rows").over(tree).alias("n")), "ranges")
    placed = ordered.join(ranges, ["tree", "part"]).withColumn("at", F.col("row") + F.col("shift"))
    return placed.drop("part", "row", "shift", "key"), ranges.agg(F.max("n")).first()[0] or 0


def _grown(nodes: DataFrame) -> DataFrame:
    """Add ``block`` and the ``path`` within it, and turn the first ``node`` of a block into the block's top."""
    nodes = nodes.withColumn("block", F.floor(F.col("at") / BLOCK))
    block = Window.partitionBy("tree", "block").orderBy("at")
    so_far = block.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    path = []
    for level in range(LEVELS):
        step = RUN**level
        slot = F.floor(F.col("at") / step) % RUN
        left = [F.when(slot >= k, F.lag("node", k * step).over(block)) for k in range(RUN - 1, 0, -1)]
        right = [F.when(slot + k < RUN, F.lead("node", k * step).over(block)) for k in range(1, RUN)]
        # One node alone is the top of its tree and is not hashed again.
        hashed = (F.col("at") % step == 0) & (F.col("n") > step)
        sides = {
            f"{name}{level}": F.when(hashed, F.concat(*(F.coalesce(node, F.lit("")) for node in side)))
            for name, side in (("left", left), ("right", right))
        }
        nodes = nodes.withColumns(sides)
        parent = F.when(hashed, F.sha2(F.concat("node", f"right{level}"), 256)).otherwise(F.col("node"))
        nodes = nodes.withColumn("node", F.when(F.col("at") % (RUN * step) == 0, parent))
        # What stands beside a node counts for every leaf below it: the rows up to the next node.
        path.append(F.struct(*(F.last(f"{name}{level}", ignorenulls=True).over(so_far).alias(name) for name in ("left", "right"))))
    return nodes.withColumn("path", F.filter(F.array(*path), lambda beside: beside["left"].isNotNull()))


def _with_paths(nodes: DataFrame, most: int, finish: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``path`` to nodes of trees with at most ``most`` nodes, and what ``finish`` adds to the tops of the trees."""
    grown = _grown(nodes)
    tops = grown.where(F.col("at") % BLOCK == 0)
    tops = saved(tops.select("tree", F.col("block").alias("at"), F.ceil(F.col("n") / BLOCK).alias("n"), "node"), "tops")
    above = _with_paths(tops, -(-most // BLOCK), finish) if most > BLOCK else finish(tops)
    above = above.drop("n", "node").withColumnsRenamed({"at": "block", "path": "rest"})
    joined = grown.drop("node", "n").join(above, ["tree", "block"])
    return joined.withColumn("path", F.concat("path", "rest")).drop("rest", "block")


def _join_sources(tops: DataFrame) -> DataFrame:
    """Add root, subroot and the path between them to the tops (tree, at, n, node) of all sources."""
    sources, most = _positions(tops.select(F.lit("").alias("tree"), F.col("tree").alias("key"), "node", F.struct("tree", "node").alias("row_")))
    nothing = F.array().cast("array<struct<left:string,right:string>>")
    proven = _with_paths(sources, most, lambda top: top.withColumns({"path": nothing, "root": F.col("node")}))
    return proven.select("row_.tree", F.lit(0).cast("long").alias("at"), "path", F.col("row_.node").alias("subroot"), "root")


def with_proofs(leaves: DataFrame) -> DataFrame:
    """Add subroot, root and path to leaves (doc_id, source, leaf, and any other columns).

    ``path`` lists, from the leaf up, the hashes left and right of it in each run.
    """
    # A missing source gives the empty name, which comes first and which no other source gives.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    rows = leaves.select(tree.alias("tree"), F.col("doc_id").alias("key"), F.col("leaf").alias("node"), F.struct("*").alias("row_"))
    placed, most = _positions(saved(rows, "leaves"))
    return _with_paths(placed, most, _join_sources).select("row_.*", "subroot", "root", "path")


def check_copies(docs: DataFrame, copy: str) -> DataFrame:
    """Build the tree over ``docs`` and check a copy of each text against its root.

    ``copy`` names the column that holds the text as the copy has it.  Columns:
    doc_id, leaf, subroot, root, proof_sha256 (of the hashes beside the path),
    folded_root (what the copy gives with these hashes) and verified.
    """
    original = [F.col(name) for name in FIELDS]
    leaves = docs.select("doc_id", "source", leaf_hash(*original).alias("leaf"), leaf_hash(*original[:-1], F.col(copy)).alias("copy"))
    checked = with_proofs(leaves).withColumn("folded_root", folded(F.col("copy"), F.col("path")))
    return checked.select(
        "doc_id", "leaf", "subroot", "root", path_hash(F.col("path")).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
