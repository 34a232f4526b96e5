"""Mixing sources to target weights by drawing fixed-length blocks of their text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .text import WORD_PATTERN

_SEGMENTS = 4096
_ROUNDS = 16
_DRAWS_PER_ROW = 16_384


def permuted(index: Column, size: Column, *key: Column | str | int) -> Column:
    """Place of ``index`` in a pseudorandom order of 0 .. ``size`` - 1; each key gives another order.

    Every round pairs the places up by a hashed mirror point and swaps a pair or leaves it, by one
    hashed bit for both, so the result is a permutation for any size."""
    keys = [F.lit(k) if isinstance(k, (str, int)) else k for k in key]

    def swap(place: Column, turn: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(turn, *keys), size) - place, size)
        return F.when(F.xxhash64(turn, F.greatest(place, other), *keys) % 2 == 0, place).otherwise(other)

    return F.aggregate(F.array(*[F.lit(t) for t in range(_ROUNDS)]), index.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """(source, source_size, target): how many words of each source the mix should take.

    Sources in code-point order, null last, get ``weights`` in turn and share the total size by
    them. A target stops at ``most`` times its source's size; the excess is shared again by weight.
    That ends where all sources below their limit get the same amount per unit of weight, which a
    running sum over the sources by their limit per weight finds. Holds one row per source."""
    found = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    found = found.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn % len(weights) + 1))
    limit = F.col("source_size") * most
    found = found.withColumn("limit", limit).withColumn("reach", limit / F.col("weight"))
    everyone = Window.partitionBy()
    before = Window.orderBy("reach", "source").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    open_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    found = found.withColumn("share", left / open_weight)
    # The first source whose limit is not reached sets the share of all that follow it.
    share = F.min(F.when(F.col("share") <= F.col("reach"), F.struct("reach", "share"))).over(everyone)["share"]
    return found.select(
        "source", "source_size",
        F.least(F.col("limit").cast("double"), F.coalesce(share, F.lit(0.0)) * F.col("weight")).alias("target"),
    )


def word_count(text: str) -> Column:
    """Number of words of a text column; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def placed_documents(docs: DataFrame) -> DataFrame:
    """The rows, which hold doc_id, source, size and tie, with their place in the source's stream.

    The stream runs through hashed segments of each source, so a source with a large share of all
    rows is summed up in many tasks, and one row per segment gives the offsets. Adds source_key
    (never null), segment and place, which together are unique, and start, the words before it."""
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = docs.withColumn("source_key", key).withColumn("segment", F.pmod(F.xxhash64("doc_id"), F.lit(_SEGMENTS)))
    inside = Window.partitionBy("source_key", "segment").orderBy("doc_id", "size", "tie")
    words_before = F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, -1))
    earlier = Window.partitionBy("source_key").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy("source_key", "segment").agg(F.sum("size").alias("words"))
        .select("source_key", "segment", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    )
    placed = rows.withColumn("place", F.row_number().over(inside)).withColumn("inner", words_before)
    return placed.join(offsets, ["source_key", "segment"]).withColumn(
        "start", F.col("offset") + F.coalesce("inner", F.lit(0))
    ).drop("offset", "inner")


def block_draws(targets: DataFrame, block_words: int, shard_blocks: int = 1024, seed: int = 0) -> DataFrame:
    """The mix as (shard, slot, source_key, block, drawn): which block of which source fills each slot.

    Each source gets as many slots as its target fills, and ``drawn`` is the number of words taken
    from the block's start. Only a source's last draw takes a part of a block, so that its words meet
    the target whatever its size. All slots are dealt over the shards in one
    pseudorandom order, so the sources' counts per shard are a multinomial draw on the condition
    that their totals meet the targets. A source's slots run through its blocks in a pseudorandom
    order, a new one each time all blocks are used, so no block is repeated before every other.
    The short block at a source's end comes last in each turn."""
    spark = targets.sparkSession
    size, wanted = F.col("source_size"), F.round("target").cast("long")
    key = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    plan = targets.where((size > 0) & (wanted > 0)).select(
        key.alias("source_key"), F.ceil(size / block_words).alias("blocks"), size.alias("words"),
        F.floor(wanted / size).alias("turns"), (wanted % size).alias("rest"),
    ).withColumn("draws", F.col("turns") * F.col("blocks") + F.ceil(F.col("rest") / block_words))
    everyone = Window.partitionBy()
    before = Window.orderBy("source_key").rowsBetween(Window.unboundedPreceding, -1)
    plan = plan.withColumn("slots", F.sum("draws").over(everyone)).withColumn(
        "first", F.coalesce(F.sum("draws").over(before), F.lit(0))
    )
    step = F.lit(_DRAWS_PER_ROW).cast("long")
    runs = plan.withColumn("low", F.explode(F.sequence(F.lit(0).cast("long"), F.col("draws") - 1, step)))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    draw = F.explode(F.sequence("low", F.least(F.col("low") + step, "draws") - 1))
    slots = runs.repartition(tasks, "source_key", "low").withColumn("draw", draw)
    slot = permuted(F.col("first") + F.col("draw"), F.col("slots"), seed, "slot")
    turn, place, full = F.floor(F.col("draw") / F.col("blocks")), F.col("draw") % F.col("blocks"), F.col("blocks") - 1
    mixed = permuted(place, F.greatest(full, F.lit(1)), seed, F.col("source_key"), turn)
    left = F.when(turn < F.col("turns"), F.col("words")).otherwise(F.col("rest")) - place * block_words
    return slots.select(
        slot.alias("slot"), "source_key", F.when(place < full, mixed).otherwise(full).alias("block"),
        F.least(left, F.lit(block_words)).alias("drawn"),
    ).withColumn("shard", F.floor(F.col("slot") / shard_blocks))


def mixed_blocks(placed: DataFrame, draws: DataFrame, block_words: int) -> DataFrame:
    """The mix by shard and slot: each row is what one document gives to the block that fills the slot.

    Blocks are joined by source and index. Rows hold the columns of ``placed``, shard, slot, begin (the
    document's words before the piece) and taken, its number of words. Documents that the mix does not
    take have a row without a slot and 0 words."""
    last = F.floor((F.col("start") + F.col("size") - 1) / block_words)
    first = F.floor(F.col("start") / block_words)
    pieces = placed.withColumn("block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(first, last))))
    offset = F.greatest(F.col("start") - F.col("block") * block_words, F.lit(0))
    begin = F.greatest(F.col("block") * block_words - F.col("start"), F.lit(0))
    words = F.least(F.lit(block_words) - offset, F.col("size") - begin)
    pieces = pieces.withColumns({"offset": offset, "begin": begin, "words": words})
    taken = F.greatest(F.least("words", F.col("drawn") - F.col("offset")), F.lit(0))
    # The planner takes the drawn blocks for as few as the sources they come from, and would
    # broadcast them.
    return pieces.join(draws.hint("merge"), ["source_key", "block"], "left").withColumn(
        "taken", F.when(F.col("drawn").isNull(), 0).otherwise(taken)
    ).drop("offset", "words", "drawn", "block")


def _sized(docs: DataFrame, *more: Column) -> DataFrame:
    tie = F.xxhash64("text").alias("tie")
    return docs.select("doc_id", "source", word_count("text").alias("size"), tie, *more)


def mix_report(docs: DataFrame, block_words: int = 128, seed: int = 0) -> DataFrame:
    """(doc_id, size, source_size, target, taken) for every row of ``docs``.

    ``taken`` is the number of the document's words in the mix, repeats counted. Null texts have
    size 0 and null sources are one source. Reruns with the same seed agree."""
    sized = _sized(docs)
    targets = source_targets(sized)
    mix = mixed_blocks(placed_documents(sized), block_draws(targets, block_words, seed=seed), block_words)
    rows = mix.groupBy("source_key", "segment", "place").agg(
        F.first("doc_id").alias("doc_id"), F.first("size").alias("size"), F.sum("taken").alias("taken")
    )
    named = targets.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"), "source_size", "target"
    )
    return rows.join(named, "source_key").select("doc_id", "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, block_words: int = 128, seed: int = 0) -> DataFrame:
    """The mix as documents, with the columns of ``docs`` (doc_id, text, source, n_chars, others).

    A document comes back once for each time the mix takes some of its blocks: first with the words
    taken at least once, then with those taken twice, and so on. Words keep the white space after
    them, and a document taken whole keeps its text as it is. Documents that the mix does not take
    are left out, and so are those without words."""
    targets = source_targets(_sized(docs))
    draws = block_draws(targets, block_words, seed=seed)
    key = ["source_key", "segment", "place"]
    mix = mixed_blocks(placed_documents(_sized(docs)), draws, block_words).where("taken > 0")
    # The n-th time that a piece is taken belongs to the document's n-th copy.
    turn = F.row_number().over(Window.partitionBy(*key, "begin").orderBy(F.desc("taken"), "slot"))
    copies = mix.withColumn("turn", turn).groupBy(*key, "turn").agg(
        F.array_sort(F.collect_list(F.struct("begin", "taken"))).alias("pieces"), F.sum("taken").alias("words")
    )
    chosen = placed_documents(_sized(docs, F.struct("*").alias("row"))).join(copies, key)
    parts = F.split(F.regexp_replace("row.text", r"^[\x20\x09-\x0D]+", ""), r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    piece = lambda words: lambda p: F.array_join(F.slice(words, p.begin.cast("int") + 1, p.taken.cast("int")), "")
    # The text is split once: inside the outer function its words are a value, not an expression.
    part = F.transform(F.array(parts), lambda words: F.array_join(F.transform("pieces", piece(words)), ""))[0]
    text = F.when(F.col("words") == F.col("size"), F.col("row.text")).otherwise(part)
    return chosen.select("row.*", text.alias("_mixed")).withColumns(
        {"text": F.col("_mixed"), "n_chars": F.length("_mixed").cast("long")}
    ).select(docs.columns)
