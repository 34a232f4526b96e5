"""Groups of documents that share most of their word shingles, found through a forest of sorted MinHashes.

The forest only says which texts may be alike. Every link is confirmed on the full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.graph import link_components
from ..session import written
from .text import run_hashes, word_hashes

_TREES = 24
_SLOTS = 6
_SLOT_BITS = 9
_LEAST_SLOTS = 4
_DENSE = 256
_TILE_SHINGLES = 400_000
_FACTORS = np.random.default_rng(11).integers(1, 1 << 63, _TREES * _SLOTS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``width`` words.

    A shorter text is one run, and a text without words has none."""
    words = word_hashes(text or "")
    return np.unique(run_hashes(words, min(width, len(words)))) if len(words) else words


def forest_places(shingles: np.ndarray) -> np.ndarray:
    """The text's place in the sorted order of each tree, as whole numbers.

    A place is the tree's number followed by ``_SLOTS`` short MinHashes of its own. Two texts have the
    same value in a slot about as often as a shingle of either lies in both."""
    lowest = np.full(len(_FACTORS), np.iinfo(np.uint64).max)
    for start in range(0, len(shingles), 1024):
        np.minimum(lowest, (shingles[start:start + 1024, None] * _FACTORS).min(axis=0), out=lowest)
    short = (lowest * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOT_BITS)
    places = np.arange(_TREES, dtype=np.uint64)
    for slot in short.reshape(_TREES, _SLOTS).T:
        places = (places << np.uint64(_SLOT_BITS)) | slot
    return places.view(np.int64)


def _described(text: Column, width: int) -> Column:
    @F.pandas_udf("n_shingles long, set_id long, places array<long>")
    def of(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            shingles = shingle_set(text, width)
            rows.append((len(shingles), _set_id(shingles), forest_places(shingles)))
        return pd.DataFrame(rows, columns=["n_shingles", "set_id", "places"])

    return of(text)


def _set_id(shingles: np.ndarray) -> int:
    mixed = (shingles ^ (shingles >> np.uint64(31))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return int((mixed ^ (mixed >> np.uint64(29))).sum(dtype=np.uint64).view(np.int64))


def _common_slots(a: Column, b: Column) -> Column:
    """Number of leading slots that two places of the same tree share; 0 for different trees."""
    shifts = [_SLOT_BITS * i for i in range(_SLOTS)]
    same = [F.when(F.shiftright(a, s) == F.shiftright(b, s), 1).otherwise(0) for s in shifts]
    return F.coalesce(sum(same[1:], same[0]), F.lit(0))


def neighbour_links(sets: DataFrame) -> DataFrame:
    """Links (set_id, other) between neighbours in the sorted orders with a long enough common prefix.

    ``sets`` holds set_id and places. Four common slots are enough where the order is sparse. Where over
    ``_DENSE`` texts in a row share a prefix, one slot more than that is needed, up to all of them.
    Neighbours in a row that qualify end up in one group, so texts that share a prefix need no link of their own.
    Each order is dealt over tasks by ranges, and the ranges' ends are linked apart."""
    tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = sets.select(F.explode("places").alias("place"), "set_id")
    dealt = entries.repartitionByRange(tasks, "place", "set_id").withColumn("part", F.spark_partition_id())
    order = Window.partitionBy("part").orderBy("place", "set_id")
    before = F.lag(F.struct("place", "set_id")).over(order)
    far = F.greatest(
        _common_slots(F.col("place"), F.lag("place", _DENSE).over(order)),
        _common_slots(F.lag("place").over(order), F.lead("place", _DENSE - 1).over(order)),
    )
    marked = written(dealt.select("part", "place", "set_id", before.alias("before"), far.alias("far")), "shingles")
    ends = marked.groupBy("part").agg(
        F.min(F.struct("place", "set_id")).alias("first"), F.max(F.struct("place", "set_id")).alias("last")
    )
    # One row per task.
    joints = ends.select("first.place", "first.set_id", F.lag("last").over(Window.orderBy("part")).alias("before"))
    needed = F.greatest(F.lit(_LEAST_SLOTS), F.least(F.lit(_SLOTS), F.col("far") + 1))
    return (
        marked.select("place", "set_id", "before", "far").unionByName(joints.withColumn("far", F.lit(0)))
        .where(_common_slots(F.col("place"), F.col("before.place")) >= needed)
        .select("set_id", F.col("before.set_id").alias("other"))
    )


def linked_sets(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """(id, first id of its group) for sets joined by links of at least ``percent`` % similarity.

    All pairs' common shingles are counted at once, as products of 0/1 rows over the shingles that
    two or more of the sets hold."""
    sizes = np.array([len(s) for s in sets])
    found, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = times > 1
    place = np.cumsum(shared) - 1
    chosen = shared[column]
    row, column = row[chosen], place[column[chosen]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(shared.sum()), 4096):
        low, high = np.searchsorted(column, [start, start + 4096])
        held = np.zeros((len(sets), 4096), np.float32)
        held[row[low:high], column[low:high] - start] = 1
        common += held @ held.T
    near = 100 * common >= percent * (sizes[:, None] + sizes - common)
    np.fill_diagonal(near, True)
    group = np.arange(len(sets))
    while True:
        lowest = np.where(near, group, len(sets)).min(axis=1)
        lowest = np.minimum(lowest, lowest[lowest])
        if (lowest == group).all():
            break
        group = lowest
    joined = np.flatnonzero(group != np.arange(len(sets)))
    return zip(ids[joined], ids[group[joined]])


def _compare(tiles: DataFrame, percent: int) -> DataFrame:
    """Links (set_id, other) within each cluster of each tile, on the full sets."""

    def links(tile: pd.DataFrame) -> pd.DataFrame:
        tile = tile.drop_duplicates("set_id").sort_values("cluster", kind="stable")
        ids = tile["set_id"].to_numpy()
        sets = [np.asarray(s, np.int64).view(np.uint64) for s in tile["shingles"]]
        edges = [0, *np.flatnonzero(np.diff(tile["cluster"])) + 1, len(ids)]
        found = [p for a, b in zip(edges, edges[1:]) if b - a > 1 for p in linked_sets(ids[a:b], sets[a:b], percent)]
        return pd.DataFrame(found, columns=["set_id", "other"]).astype("int64")

    return tiles.groupBy("tile").applyInPandas(links, "set_id long, other long")


def confirmed_links(members: DataFrame, percent: int) -> DataFrame:
    """Links (set_id, other) that join all sets of a cluster which are similar enough, directly or in steps.

    ``members`` holds cluster, set_id and shingles. Clusters are compared in tiles of bounded size. A
    large cluster has several: first each is compared within itself, which joins most sets of a
    dense cluster to one group. Only sets outside the cluster's largest group are then compared with all tiles."""
    size = F.sum(F.greatest(F.size("shingles"), F.lit(_TILE_SHINGLES // 2000)))  # at most some 2,000 sets a tile
    clusters = members.groupBy("cluster").agg(F.ceil(size / _TILE_SHINGLES).alias("blocks"))
    total = members.agg(size).first()[0] or 0
    shared_tiles = int(-(-total // _TILE_SHINGLES)) or 1
    placed = written(
        members.join(clusters, "cluster").withColumn("block", F.pmod(F.xxhash64("set_id"), "blocks")), "shingles"
    )
    small = F.pmod(F.xxhash64("cluster"), F.lit(shared_tiles))
    tile = F.when(F.col("blocks") == 1, small).otherwise(F.xxhash64("cluster", "block"))
    first = written(_compare(placed.withColumn("tile", tile), percent), "shingles")
    large = placed.where("blocks > 1")
    if large.isEmpty():
        return first
    groups = link_components(first, "set_id", "other", "set_id", "grp")
    named = large.select("cluster", "set_id").join(groups, "set_id", "left").withColumn("grp", F.coalesce("grp", "set_id"))
    sizes = named.groupBy("cluster", "grp").agg(F.count(F.lit(1)).alias("n"))
    main = sizes.groupBy("cluster").agg(F.max_by("grp", F.struct("n", "grp")).alias("main"))
    strays = written(
        large.join(named.join(main, "cluster").where("grp <> main").select("set_id"), "set_id"), "shingles"
    )
    rows = strays.groupBy("cluster").agg(F.ceil(size / _TILE_SHINGLES).alias("rows"))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    columns = ["cluster", "set_id", "shingles", "block", "row"]
    left = strays.join(rows, "cluster").withColumn("row", F.pmod(F.xxhash64("set_id", F.lit(1)), "rows"))
    left = left.drop("block").withColumn("block", every("blocks")).select(columns)
    right = large.join(rows, "cluster").withColumn("row", every("rows")).select(columns)
    crossed = left.unionByName(right).withColumn("tile", F.xxhash64("cluster", "block", "row"))
    return first.unionByName(written(_compare(crossed, percent), "shingles"))


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Documents are linked when their sets of ``width``-word shingles are at least ``percent`` % alike
    (common shingles against all of both). component_id is the smallest doc_id reachable over
    links. Equal sets are compared once, so copies cost no more than one document. A text without
    words, or a null one, is linked with nothing. Repeated rows are returned as often as they occur.
    Rows without an id are grouped with equal texts only."""
    described = docs.select("doc_id", _described(F.col("text"), width).alias("found")).select("doc_id", "found.*")
    marks = written(described, "shingles")
    sets = written(
        marks.where("n_shingles > 0").groupBy("set_id").agg(
            F.min("doc_id").alias("first_id"), F.any_value("places").alias("places")
        ), "shingles",
    )
    clusters = link_components(neighbour_links(sets), "set_id", "other", "set_id", "cluster")
    chosen = written(clusters.join(sets.select("set_id", "first_id"), "set_id"), "shingles")

    @F.pandas_udf("array<long>")
    def shingles(texts: pd.Series, wanted: pd.Series) -> pd.Series:
        found = (shingle_set(t, width) for t in texts)
        return pd.Series([s.view(np.int64) if _set_id(s) == i else None for s, i in zip(found, wanted)], dtype="object")

    # A merge join at every size, so that a larger table costs no more for its bytes than a small one.
    read = docs.select(F.col("doc_id").alias("first_id"), "text").join(chosen.hint("merge"), "first_id")
    members = written(read.select("cluster", "set_id", shingles("text", "set_id").alias("shingles")), "shingles")
    links = confirmed_links(members.where("shingles is not null"), percent)  # null: another text with the same id
    linked = link_components(links, "set_id", "other", "set_id", "grp")
    rooted = sets.select("set_id", "first_id").join(linked, "set_id", "left").withColumn("grp", F.coalesce("grp", "set_id"))
    smallest = rooted.groupBy("grp").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "grp").select("set_id", "component_id")
    worded = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return marks.drop("places").join(named, "set_id", "left").select(
        "doc_id", "n_shingles", worded.alias("component_id")
    )
