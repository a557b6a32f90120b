"""Ranking and validity operators over keyed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_versions(
    df: DataFrame,
    keys: Sequence[Column | str],
    order: Sequence[Column],
    out: str,
    strategy: str = "window",
) -> DataFrame:
    """Number each key's rows 1, 2, ... in ``order`` without gaps.

    ``strategy="window"`` ranks with a window partitioned by the key, which
    sorts each key's rows in one task.  ``strategy="position"`` (one key
    column) numbers all rows 1..N in (key, order) and subtracts each key's
    first position, taken by a partial aggregate and joined back through a
    size-checked lookup, so a key holding a large share of the rows is
    spread over every task.  ``"auto"`` picks the position route only when
    :func:`has_hot_group` finds a key too large for one task.
    """
    if strategy != "window" and len(keys) == 1:
        key = F.col(keys[0]) if isinstance(keys[0], str) else keys[0]
        if strategy == "position" or has_hot_group(df, key):
            return _rank_by_position(df, key, order, out)
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w))


def _rank_by_position(df: DataFrame, key: Column, order: Sequence[Column], out: str) -> DataFrame:
    from sluice.operators.joins import lookup_join
    from sluice.operators.keys import gap_free_key

    numbered = gap_free_key(df.withColumn("_rk", key), [F.col("_rk").asc_nulls_first(), *order], "_seq")
    firsts = numbered.groupBy(F.col("_rk").alias("_fk")).agg(F.min("_seq").alias("_first"))
    # NULL keys form one group of their own, like a window's NULL partition.
    joined = lookup_join(
        numbered.withColumn("_rkj", F.coalesce(F.col("_rk").cast("string"), F.lit("\u0000null"))),
        firsts.withColumn("_fkj", F.coalesce(F.col("_fk").cast("string"), F.lit("\u0000null"))).drop("_fk"),
        "_rkj",
        "_fkj",
    )
    return joined.withColumn(out, (F.col("_seq") - F.col("_first") + 1).cast("int")).drop(
        "_rk", "_rkj", "_seq", "_first"
    )


def keep_latest(df: DataFrame, keys: Sequence[Column | str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per key in ``order`` (the whole row).

    Filtering directly on the rank lets Spark plan a ``WindowGroupLimit``
    on both sides of the shuffle: each map task keeps one row per key
    before anything moves, so a hot key ships one row per task, not all
    of its rows.
    """
    ranked = rank_versions(df, keys, order, "_version_rank")
    return ranked.where(F.col("_version_rank") == 1).drop("_version_rank")


#: A group with more rows than this is not sorted in one task, whatever its share of the table.
LARGEST_GROUP = 1_000_000


def has_hot_group(df: DataFrame, group: Column) -> bool:
    """Whether the largest group is too large to sort in one task.

    A partial count per task keeps the shuffle to one row per group and task.
    """
    counts = df.groupBy(group.alias("_g")).agg(F.count(F.lit(1)).alias("_n"))
    return (counts.agg(F.max("_n")).first()[0] or 0) > LARGEST_GROUP


def close_validity(
    df: DataFrame,
    group: Column,
    start: str,
    tiebreak: Sequence[str],
    out: str,
    strategy: str = "auto",
) -> DataFrame:
    """End each version the day before the next version of its group starts.

    The supplied end is ignored; the last version of a group stays open
    (NULL).  Two versions with the same start can end before they start.

    ``strategy="window"`` uses a window partitioned by the group, which
    sorts each group in one task.  ``strategy="position"`` numbers the rows
    1..N across the whole table in (group, start, tiebreak) order and joins
    each row to the row numbered one higher: a join on a unique key, which
    spreads even a huge group over every task.  ``"auto"`` takes the
    position route only when :func:`has_hot_group` finds a group too large
    for one task.
    """
    order_cols = [F.col(start).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in tiebreak]
    if strategy == "position" or (strategy == "auto" and has_hot_group(df, group)):
        return _close_by_position(df, group, start, order_cols, out)
    w = Window.partitionBy(group).orderBy(*order_cols)
    next_start = F.lead(F.col(start)).over(w)
    return df.withColumn(out, F.date_sub(next_start.cast("date"), 1))


def _close_by_position(df: DataFrame, group: Column, start: str, order_cols: list, out: str) -> DataFrame:
    from sluice.operators.keys import gap_free_key

    keyed = df.withColumn("_grp", group)
    numbered = gap_free_key(keyed, [F.col("_grp").asc_nulls_first(), *order_cols], "_seq")
    following = numbered.select(
        (F.col("_seq") - 1).alias("_seq"), F.col("_grp").alias("_next_grp"), F.col(start).alias("_next_start")
    )
    joined = numbered.join(following, "_seq", "left")
    same_group = F.col("_grp").eqNullSafe(F.col("_next_grp"))
    end = F.when(same_group, F.date_sub(F.col("_next_start").cast("date"), 1))
    return joined.withColumn(out, end).drop("_grp", "_seq", "_next_grp", "_next_start")
