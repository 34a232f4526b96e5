"""A Merkle tree over the rows of a dataset, so that any row can be proved to belong to it.

Every source has a tree of its own over its documents in id order, and one more tree joins the
sources' roots. Only every few levels of a tree are written; the nodes between them are computed
again, one aligned subtree at a time, when a proof needs them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import written

_FAN_OUT = 3
_KEPT_EVERY = 4
_SUBTREE = _FAN_OUT**_KEPT_EVERY


def row_digest(*columns: Column) -> Column:
    """SHA-256 of the values: ``-`` for a null, otherwise the byte count, a colon and the value."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


@dataclass
class Tree:
    """The written levels of the trees of all groups, leaves first.

    Each level holds grp, place (from 0), digest and nodes, the group's number of nodes there. Level i
    lies ``_KEPT_EVERY`` * i levels above the leaves; in the last one every group has its root only."""

    levels: list[DataFrame]

    def roots(self) -> DataFrame:
        return self.levels[-1].select("grp", F.col("digest").alias("subroot"))


def numbered(rows: DataFrame, group: str, *order: str) -> DataFrame:
    """Add place, each row's number from 0 within its group, and nodes, the group's number of rows.

    Rows are dealt over tasks by ranges of (group, order), so a group with a large share of all rows
    is ordered in many tasks. One row per task and group then gives the numbers before each range."""
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = rows.repartitionByRange(tasks, group, *order).sortWithinPartitions(group, *order)
    # Numbers rise by one within a task, from a multiple of 2^33.
    dealt = written(ranges.withColumn("_row", F.monotonically_increasing_id()), "merkle")
    part = F.shiftright("_row", 33)
    counts = dealt.groupBy(group, part.alias("_part")).agg(F.min("_row").alias("_first"), F.count(F.lit(1)).alias("n"))
    all_rows = Window.partitionBy(group)
    before = all_rows.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        group, "_part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
        F.sum("n").over(all_rows).alias("nodes"),
    )
    return dealt.withColumn("_part", part).join(starts, [group, "_part"]).withColumn(
        "place", F.col("_row") + F.col("_shift")
    ).drop("_row", "_part", "_shift")


def _levels_up(nodes: Column) -> Column:
    """How many levels to climb from a level of that many nodes: to the next written one or the root."""
    return sum((F.when(nodes > _FAN_OUT**i, 1).otherwise(0) for i in range(_KEPT_EVERY)), F.lit(0))


def _parents(digests: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.size(digests) - 1) / _FAN_OUT).cast("int"))
    return F.transform(runs, lambda i: F.sha2(F.array_join(F.slice(digests, i * _FAN_OUT + 1, _FAN_OUT), ""), 256))


def _subtrees(level: DataFrame) -> DataFrame:
    """One row per aligned subtree of a level: grp, block, nodes, members and all its inner levels."""
    found = level.withColumn("block", F.floor(F.col("place") / _SUBTREE)).groupBy("grp", "block").agg(
        F.first("nodes").alias("nodes"), F.array_sort(F.collect_list(F.struct("place", "digest"))).alias("members")
    )
    steps = F.slice(F.array(*map(F.lit, range(_KEPT_EVERY))), 1, _levels_up(F.col("nodes")))
    inner = F.aggregate(
        steps, F.array(F.col("members.digest")),
        lambda known, _: F.concat(known, F.array(_parents(F.element_at(known, -1)))),
    )
    return found.withColumn("inner", inner)


def build_tree(leaves: DataFrame) -> Tree:
    """Write the levels of a tree for each group of ``leaves`` (grp, place, digest, nodes).

    An empty table has one empty level. A group with a single leaf has that leaf as its root."""
    levels = [leaves]
    most = leaves.agg(F.max("nodes")).first()[0] or 0
    while most > 1:
        above = _subtrees(levels[-1]).select(
            "grp", F.col("block").alias("place"), F.element_at(F.element_at("inner", -1), 1).alias("digest"),
            F.ceil(F.col("nodes") / _SUBTREE).alias("nodes"),
        )
        levels.append(written(above, "merkle"))
        most = -(-most // _SUBTREE)
    return Tree(levels)


def proofs(tree: Tree, above: DataFrame) -> DataFrame:
    """(grp, place, siblings) for every leaf: per level up to the root, the run's digests before and
    after the leaf's own ancestor, each joined to one text.

    ``above`` (grp, siblings) continues the path beyond each group's root. Inner nodes are computed
    again from the written level below them, one subtree at a time, and are not kept."""
    paths = above.select("grp", F.lit(0).cast("long").alias("place"), "siblings")
    for depth, level in reversed(list(enumerate(tree.levels))):
        if depth == len(tree.levels) - 1:
            continue
        parents = paths.withColumnRenamed("place", "block")
        nodes = _subtrees(level).join(parents, ["grp", "block"]).select(
            "grp", "inner", "siblings", F.posexplode("members").alias("i", "member")
        )
        paths = nodes.select("grp", "member.place", F.concat(_siblings(), "siblings").alias("siblings"))
        if depth:
            paths = written(paths, "merkle")
    return paths


def _siblings() -> Column:
    """Siblings of the ``i``-th member's ancestors in the levels ``inner`` of its subtree."""

    def at(digests: Column, level: Column) -> Column:
        place = F.floor(F.col("i") / F.pow(F.lit(_FAN_OUT), level)).cast("int")
        turn = place % _FAN_OUT
        return F.struct(
            F.array_join(F.slice(digests, place - turn + 1, turn), "").alias("before"),
            F.array_join(F.slice(digests, place + 2, _FAN_OUT - 1 - turn), "").alias("after"),
        )

    return F.transform(F.slice("inner", 1, F.size("inner") - 1), at)


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that a leaf digest and its siblings lead to."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s.before, node, s.after), 256))


def prove_rows(leaves: DataFrame) -> DataFrame:
    """Every row of ``leaves`` with place, subroot, root and its siblings up to the root.

    ``leaves`` holds doc_id, source and leaf, a digest as lower-case hex, and may hold other columns.
    Documents of a source are ordered by id, null first, then by digest, so repeated rows are leaves of their
    own. The null source comes first among the sources. An empty table gives no rows."""
    group = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    hashed = written(leaves.withColumn("grp", group), "merkle")  # finding the ranges reads the rows twice
    placed = written(numbered(hashed, "grp", "doc_id", "leaf"), "merkle")
    tree = build_tree(placed.select("grp", "place", F.col("leaf").alias("digest"), "nodes"))
    roots = tree.roots().withColumn("all", F.lit(""))
    sources = written(numbered(roots, "all", "grp"), "merkle")
    top = build_tree(sources.select(F.col("all").alias("grp"), "place", F.col("subroot").alias("digest"), "nodes"))
    nothing = F.array().cast("array<struct<before:string,after:string>>")
    ends = top.roots().select("grp", F.col("subroot").alias("root"), nothing.alias("siblings"))
    paths = proofs(top, ends).withColumnRenamed("grp", "all")
    named = written(
        sources.join(paths, ["all", "place"]).join(ends.select(F.col("grp").alias("all"), "root"), "all")
        .select("grp", "subroot", "root", "siblings"), "merkle",
    )
    found = proofs(tree, named.select("grp", "siblings"))
    return placed.join(found, ["grp", "place"]).join(named.drop("siblings"), "grp").drop("grp", "nodes")
