"""Behavioural features of card transactions.

Each function adds named columns to a transaction frame and keeps every row.
Unordered statistics are aggregated per key and joined back; order-dependent
ones use the segment operators of ``cardwatch.operators.sequence``.  The
row order used by the order-dependent features is

* holder order: ``chid, cano, locdt, loctm`` and then the tie-break columns;
* card order: ``cano``, the card's last day of the week, then holder order,

with ``txkey, split`` as tie-break, so equal times never leave an order open.

``transaction_features`` adds all thirty at once with two shuffles of the
transaction rows, by holder and by card, and windows inside them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.functions.time import day_period, elapsed_seconds, week_end
from cardwatch.operators.relational import attach, group_endpoints
from cardwatch.operators.sequence import next_group_start, previous_difference, running_index

TIE_BREAK = ("txkey", "split")
# Transactions that one task sorts at a time, about 100 MB with all features.
ROWS_PER_TASK = 200_000


def add_time_columns(df: DataFrame, day: str = "locdt", clock: str = "loctm") -> DataFrame:
    """Add ``loctm_period``, ``week`` and ``global_time``; the clock is unchanged."""
    return df.select(
        "*",
        day_period(clock).alias("loctm_period"),
        week_end(day).alias("week"),
        elapsed_seconds(day, clock).alias("global_time"),
    )


def _with_week(df: DataFrame) -> DataFrame:
    return df if "week" in df.columns else df.withColumn("week", week_end("locdt"))


def merchant_span_table(df: DataFrame, tie: Sequence[str] = TIE_BREAK) -> DataFrame:
    """Per holder, merchant and week: the day of the first and last row in
    holder order, and the row count."""
    df = _with_week(df)
    return group_endpoints(
        df, ["chid", "mchno", "week"], ["cano", "locdt", "loctm", *tie], "locdt",
        "locdt_head", "locdt_tail", "rows",
    )


def add_merchant_span(df: DataFrame, tie: Sequence[str] = TIE_BREAK) -> DataFrame:
    """Add ``locdt_head``, ``locdt_tail`` and their difference.

    Card sorts before day, so the difference can be negative.
    """
    df = _with_week(df)
    span = merchant_span_table(df, tie).drop("rows")
    out = attach(df, span, ["chid", "mchno", "week"])
    return out.withColumn(
        "same_chid_mchno_separate_trans_locdt_diff", F.col("locdt_tail") - F.col("locdt_head")
    )


def card_week_table(df: DataFrame, tie: Sequence[str] = TIE_BREAK) -> DataFrame:
    """One row per holder, card and week: first and last active day, the key
    of its last row in holder order and the next card's first day when that
    card starts after this one's last day."""
    df = _with_week(df)
    last_key = F.max_by(F.struct(*[F.col(c) for c in tie]), F.struct("locdt", "loctm", *tie))
    cw = df.groupBy("chid", "cano", "week").agg(
        F.max("locdt").alias("cano_last_trans_locdt"),
        F.min("locdt").alias("same_chid_cano_week_min_locdt"),
        last_key.alias("_last_row"),
    )
    return next_group_start(
        cw, ["chid", "week"], ["cano"], "same_chid_cano_week_min_locdt",
        "cano_last_trans_locdt", "_next_card_min",
    )


def _handover_columns(tie: Sequence[str]) -> list:
    is_last = F.struct(*[F.col(c) for c in tie]) == F.col("_last_row")
    next_min = F.when(is_last, F.col("_next_card_min"))
    return [
        next_min.alias("next_card_min"),
        F.coalesce(F.col("cano_last_trans_locdt") - next_min, F.lit(0)).alias(
            "same_chid_cano_week_separate_trans_locdt_diff"
        ),
    ]


def _bounds_columns() -> list:
    return [
        (F.col("locdt") - F.col("cano_last_trans_locdt")).alias("diff_locdt_with_last_trans_cano"),
        (F.col("week") - F.col("cano_last_trans_locdt")).alias(
            "diff_locdt_with_last_trans_week_cano"
        ),
    ]


def add_card_activity_bounds(df: DataFrame, tie: Sequence[str] = TIE_BREAK) -> DataFrame:
    """Add the card's last and first active day in the holder's week and the
    distances of the row's day and week end to that last day."""
    df = _with_week(df)
    cw = card_week_table(df, tie).drop("_last_row", "_next_card_min")
    return attach(df, cw, ["chid", "cano", "week"]).select("*", *_bounds_columns())


def add_card_handover(df: DataFrame, tie: Sequence[str] = TIE_BREAK) -> DataFrame:
    """Add ``next_card_min``: on a card-week's last row in holder order, the
    first day of the holder's next card that week when it starts after this
    card's last day; and the gap ``cano_last_trans_locdt - next_card_min``
    (0 when there is none)."""
    df = _with_week(df)
    cw = card_week_table(df, tie)
    out = attach(df, cw, ["chid", "cano", "week"])
    return out.select(*df.columns, *_handover_columns(tie))


def _card_order(tie: Sequence[str]) -> list[str]:
    return ["cano_last_trans_locdt", "chid", "locdt", "loctm", *tie]


def add_time_since_previous(df: DataFrame, tie: Sequence[str] = TIE_BREAK) -> DataFrame:
    """Add ``same_cano_week_separate_trans_diff``: seconds since the previous
    row of the card-week in card order, 0 on the first.

    Needs ``cano_last_trans_locdt`` and ``global_time``.  A card under two
    holders forms two runs, so the value can be negative.  Runs of one
    holder's card on one day are the segments.
    """
    return previous_difference(
        df, ["cano", "week"], _card_order(tie), "global_time",
        "same_cano_week_separate_trans_diff", segment=3, fill=0,
        segment_keys=["chid", "cano", "locdt"],
    )


def add_merchant_sequence(df: DataFrame, tie: Sequence[str] = TIE_BREAK) -> DataFrame:
    """Add ``cano_mchno_index``: 1-based position within card and merchant in
    card order.  Needs ``cano_last_trans_locdt`` and ``week``.

    The card's last day of a week lies in that week, so ordering by it equals
    ordering by week first; a day of one holder's card at one merchant is the
    segment.
    """
    return running_index(
        df, ["cano", "mchno"], ["week", *_card_order(tie)], "cano_mchno_index", segment=4,
        segment_keys=["chid", "cano", "mchno", "locdt"],
    )


def _count():
    return F.count(F.lit(1))


# Statistics per key, as (key columns, {output name: aggregate}).
def _frequency_stats():
    return [
        (["cano"], {"mcc_frequency_per_cano": F.count("mcc")}),
        (["cano", "mchno"], {"same_cano_mchno_separate_trade_number": _count()}),
        (["cano", "week"], {"same_cano_week_separate_trade_number": _count()}),
        (["chid", "week"], {"same_chid_week_separate_trade_number": _count()}),
    ]


def _distinct_stats():
    return [
        (["chid"], {"number_of_unique_cards_owned": F.count_distinct("cano")}),
        (["cano"], {"number_of_mcc_per_cano": F.count_distinct("mcc")}),
    ]


def _amount_stats():
    return [
        (["cano", "locdt"], {
            "same_cano_locdt_separate_conam_min": F.min("conam"),
            "same_cano_locdt_separate_conam_max": F.max("conam"),
            "same_cano_locdt_separate_conam_mean": F.avg("conam"),
        }),
        (["cano", "week"], {
            "same_cano_week_separate_conam_min": F.min("conam"),
            "same_cano_week_separate_conam_max": F.max("conam"),
            "same_cano_week_separate_conam_mean": F.avg("conam"),
        }),
    ]


def _geo_stats():
    return [
        (["cano"], {
            "same_cano_separate_city_count": F.count("scity"),
            "same_cano_separate_city_nunique": F.count_distinct("scity"),
            "same_cano_separate_country_count": F.count("stocn"),
            "same_cano_separate_country_nunique": F.count_distinct("stocn"),
        }),
    ]


def _merge_by_key(specs) -> list[tuple[list[str], dict]]:
    merged: dict[tuple, dict] = {}
    for keys, aggs in specs:
        merged.setdefault(tuple(keys), {}).update(aggs)
    return [(list(k), v) for k, v in merged.items()]


def _attach_stats(df: DataFrame, specs) -> DataFrame:
    """One aggregate and one left join per distinct key."""
    out = df
    for keys, aggs in _merge_by_key(specs):
        stats = df.groupBy(*keys).agg(*[e.alias(n) for n, e in aggs.items()])
        out = attach(out, stats, keys)
    return out


def add_frequency_features(df: DataFrame) -> DataFrame:
    """Rows per card with a merchant category, per card and merchant, per
    card and week and per holder and week; every row counts itself."""
    return _attach_stats(_with_week(df), _frequency_stats())


def add_distinct_features(df: DataFrame) -> DataFrame:
    """Exact distinct cards per holder and distinct non-null categories per card."""
    return _attach_stats(df, _distinct_stats())


def add_amount_features(df: DataFrame) -> DataFrame:
    """Lowest, highest and mean amount per card and day and per card and week."""
    return _attach_stats(_with_week(df), _amount_stats())


def add_geo_features(df: DataFrame) -> DataFrame:
    """Rows with a city and a country per card, and exact distinct cities and countries."""
    return _attach_stats(df, _geo_stats())


def add_described_counts(df: DataFrame) -> DataFrame:
    """Rows of the same card with the same category, city and country.

    Null when the row's own value is null (a null key never matches).
    """
    out = df
    for col, name in [("mcc", "same_cano_mcc_count"), ("scity", "same_cano_city_count"),
                      ("stocn", "same_cano_country_count")]:
        stats = df.where(F.col(col).isNotNull()).groupBy("cano", col).agg(_count().alias(name))
        out = attach(out, stats, ["cano", col])
    return out


def _add_holder_features(df: DataFrame, tie: Sequence[str], tasks: int) -> DataFrame:
    """The features that compare a holder's cards and merchants, on rows gathered by holder."""
    seen = F.struct("cano", "locdt")
    merchant_week = Window.partitionBy("chid", "week", "mchno")
    week = Window.partitionBy("chid", "week")
    in_order = week.orderBy("cano", "locdt", "loctm", *tie)
    # In holder order a card-week's last row is followed by the first day of the next card.
    next_day = F.when(F.lead("cano").over(in_order) != F.col("cano"), F.lead("locdt").over(in_order))
    rows = df.repartition(tasks, "chid").withColumn("week", week_end("locdt"))
    rows = rows.withColumns({
        "locdt_head": F.min(seen).over(merchant_week)["locdt"],
        "locdt_tail": F.max(seen).over(merchant_week)["locdt"],
        "same_chid_week_separate_trade_number": _count().over(week),
    })
    rows = rows.withColumn("_next_day", next_day)
    rows = rows.withColumn("_card", F.dense_rank().over(Window.partitionBy("chid").orderBy("cano")))
    return rows.select(
        *df.columns, "locdt_head", "locdt_tail", "same_chid_week_separate_trade_number",
        F.when(F.col("_next_day") > F.col("locdt"), F.col("_next_day")).alias("next_card_min"),
        F.max("_card").over(Window.partitionBy("chid")).cast("long").alias("number_of_unique_cards_owned"),
    )


def _add_card_features(df: DataFrame, tie: Sequence[str], tasks: int) -> DataFrame:
    """The features of a card's own transactions, on rows gathered by card."""
    card = Window.partitionBy("cano")
    rows = add_time_columns(df.repartition(tasks, "cano"))
    holder_week = Window.partitionBy("cano", "week", "chid")
    rows = rows.withColumns({
        "cano_last_trans_locdt": F.max("locdt").over(holder_week),
        "same_chid_cano_week_min_locdt": F.min("locdt").over(holder_week),
    })
    for keys, stats in _merge_by_key(_frequency_stats() + _amount_stats()):
        if keys[0] == "cano" and len(keys) > 1:
            rows = rows.withColumns({name: e.over(Window.partitionBy(*keys)) for name, e in stats.items()})
    # A card's distinct codes are few, however often it is used.
    distinct = {"number_of_mcc_per_cano": "mcc", "same_cano_separate_city_nunique": "scity",
                "same_cano_separate_country_nunique": "stocn"}
    counts = {"mcc_frequency_per_cano": "mcc", "same_cano_separate_city_count": "scity",
              "same_cano_separate_country_count": "stocn"}
    rows = rows.withColumns(
        {name: F.count(c).over(card) for name, c in counts.items()}
        | {name: F.size(F.collect_set(c).over(card)).cast("long") for name, c in distinct.items()}
    )
    rows = previous_difference(
        rows, ["cano", "week"], _card_order(tie), "global_time", "same_cano_week_separate_trans_diff")
    return running_index(rows, ["cano", "mchno"], ["week", *_card_order(tie)], "cano_mchno_index")


def transaction_features(df: DataFrame, tie: Sequence[str] = TIE_BREAK) -> DataFrame:
    """Add all thirty behavioural features to every row.

    Most cards have hardly more than one transaction a day, so tables of
    statistics would be as long as the transactions themselves.  The rows are
    therefore shuffled twice, by holder and by card, and every feature is a
    window inside one of the two: nothing else is shuffled or joined.  A task
    holds whole cards or holders; Spark sorts them on disk if they are large.

    Each window sorts its task's rows again.  The rows are counted first, so that
    the number of tasks grows with them and these sorts stay in memory.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, math.ceil(df.count() / ROWS_PER_TASK))
    rows = _add_card_features(_add_holder_features(df, tie, tasks), tie, tasks)
    gap = F.col("cano_last_trans_locdt") - F.col("next_card_min")
    return rows.select(
        "*", *_bounds_columns(),
        F.coalesce(gap, F.lit(0)).alias("same_chid_cano_week_separate_trans_locdt_diff"),
        (F.col("locdt_tail") - F.col("locdt_head")).alias("same_chid_mchno_separate_trans_locdt_diff"),
    )


def add_card_velocity(df: DataFrame, seconds: int = 86400) -> DataFrame:
    """Add ``txns_24h`` and ``amount_24h``: the card's count and amount over the ``seconds`` before
    each row, from rows at an earlier second only.

    Rows are grouped by card and period of that length. Each also joins the next period as history,
    so a window never holds more than two periods of one card. A row without a time gets 0."""
    period = F.floor(F.col("global_time") / seconds)
    turns = F.array(F.struct(period.alias("period"), F.lit(True).alias("own")),
                    F.struct((period + 1).alias("period"), F.lit(False).alias("own")))
    rows = df.withColumn("_turn", F.explode(turns))
    recent = (
        Window.partitionBy("cano", "_turn.period").orderBy("global_time").rangeBetween(-seconds, -1)
    )
    timed = F.col("global_time").isNotNull()
    return (
        rows.withColumn("txns_24h", F.when(timed, F.count(F.lit(1)).over(recent)).otherwise(0))
        .withColumn("amount_24h", F.coalesce(F.when(timed, F.sum("conam").over(recent)), F.lit(0.0)))
        .where("_turn.own").drop("_turn")
    )
