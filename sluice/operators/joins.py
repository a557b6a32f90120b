"""Joins used by the star schema and the reference checks.

Text keys match through :func:`sluice.functions.text.match_key`.  A lookup
whose row count is known, from the job that made it, is broadcast if it is
within a bound; beyond it the join shuffles, and every key with more rows
than a task's fair share is salted.  Where no count is known, nothing is
evaluated to get one: Spark chooses the join by the sides' sizes, and
adaptive execution splits partitions that turn out skewed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.functions.text import match_key

#: Largest lookup (in rows) that may be broadcast to every executor.
BROADCAST_MAX_ROWS = 2_000_000

#: A row of a packed lookup holds up to 64 neighbouring keys, one for each bit of a ``bigint``, and takes
#: the memory of so many rows of a plain lookup.
PACKED_ROW = 6

#: Hash buckets that rows are counted in, per shuffle task, to find the keys with many rows.
BUCKETS_PER_TASK = 16


def text_key(df: DataFrame, col: str, out: str) -> DataFrame:
    return df.withColumn(out, match_key(F.col(col)))


def shuffle_tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def sized(lookup: DataFrame, rows: int | None) -> DataFrame:
    """A lookup of at most ``rows`` rows, marked for a broadcast if that is within the bound; unmarked if they aren't known."""
    return F.broadcast(lookup) if rows is not None and rows <= BROADCAST_MAX_ROWS else lookup


def hot_keys(df: DataFrame, key: str) -> dict:
    """Keys with more rows than a shuffle task's fair share, and over how many tasks to spread each.

    NULL is left out.  Rows are first counted by hash bucket, a few for each
    shuffle task, so that of many different keys only those in a crowded
    bucket are ever shuffled.  There are always fewer hot keys than tasks.
    """
    tasks = shuffle_tasks(df)
    keys = df.select(key)
    bucket = F.when(F.col(key).isNotNull(), F.pmod(F.xxhash64(key), F.lit(BUCKETS_PER_TASK * tasks)))
    sizes = dict(map(tuple, keys.groupBy(bucket.alias("_bucket")).agg(F.count(F.lit(1))).collect()))
    share = sum(sizes.values()) / tasks
    crowded = [b for b, n in sizes.items() if b is not None and n > share]
    if not crowded:
        return {}
    counts = keys.where(bucket.isin(crowded)).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.where(F.col("_n") > F.lit(share)).select(key, F.ceil(F.col("_n") / F.lit(share)).cast("int"))
    return dict(map(tuple, hot.collect()))


def _with_parts(df: DataFrame, key: str, hot: dict) -> DataFrame:
    """``df`` with ``_parts``, the number of tasks that its key's rows are spread over."""
    if not hot:
        return df.withColumn("_parts", F.lit(1))
    schema = T.StructType([T.StructField("_hot", df.schema[key].dataType), T.StructField("_n", T.IntegerType())])
    parts = df.sparkSession.createDataFrame(list(hot.items()), schema)
    joined = df.join(F.broadcast(parts), F.col(key) == F.col("_hot"), "left")
    return joined.withColumn("_parts", F.coalesce("_n", F.lit(1))).drop("_hot", "_n")


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    hot: dict,
    extra: Callable[[DataFrame, DataFrame], Column] | None = None,
    spread_by: Sequence[str] = (),
    one_each: bool = False,
) -> DataFrame:
    """Shuffled left join that spreads hot and NULL keys over several tasks.

    Left rows of a key in ``hot`` (see :func:`hot_keys`) get a salt from a
    hash of the row, so a retry gives the same one; the right rows of the
    key are copied once per salt.  A NULL key matches nothing, but its rows
    would still meet in one task, so they are spread over all.

    ``spread_by`` names columns that tell rows of one key apart well enough.
    By default the hash takes all columns, which are then all computed and
    moved, even those that the result's reader doesn't need.

    With ``one_each`` a left row meets one right row of its key at most: the
    one with the smallest values, column by column.  A task then looks its left
    rows up in a table of its share of the keys, and never sorts them.
    """
    row_hash = F.xxhash64(*[F.col(c) for c in spread_by or left.columns])
    parts = F.when(F.col(left_key).isNull(), shuffle_tasks(left)).otherwise(F.col("_parts"))
    salt = F.when(parts > 1, F.pmod(row_hash, parts).cast("int")).otherwise(0)  # few rows need their hash
    l2 = _with_parts(left, left_key, hot).withColumn("_salt", salt).drop("_parts")
    every = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
    r2 = _with_parts(right, right_key, hot).withColumn("_salt", every).drop("_parts")
    if one_each:
        r2 = r2.groupBy(right_key, "_salt").agg(*[F.min(c).alias(c) for c in right.columns if c != right_key]).hint("shuffle_hash")
    cond = (l2[left_key] == r2[right_key]) & (l2["_salt"] == r2["_salt"])
    if extra is not None:
        cond = cond & extra(l2, r2)
    return l2.join(r2, cond, "left").drop(r2[right_key]).drop(l2["_salt"]).drop(r2["_salt"])


def lookup_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    right_rows: int | None = None,
    extra: Callable[[DataFrame, DataFrame], Column] | None = None,
    counted: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Left join ``left`` to a lookup ``right``; every match gives a row.

    ``right_key`` is dropped from the result.  ``extra(left, right)`` adds
    a further join condition, such as a validity range.  ``right_rows`` is
    the lookup's row count where it is known: up to
    :data:`BROADCAST_MAX_ROWS` the lookup is broadcast, and beyond that hot
    left keys are salted.  Without it Spark chooses.

    Hot keys are found in ``counted``, by default ``left`` itself; where
    ``left`` comes from a join, its source is cheaper to count.  For
    ``spread_by`` see :func:`salted_left_join`.
    """
    if right_rows is not None and right_rows > BROADCAST_MAX_ROWS:
        hot = hot_keys(left if counted is None else counted, left_key)
        return salted_left_join(left, right, left_key, right_key, hot, extra=extra, spread_by=spread_by)
    cond = left[left_key] == right[right_key]
    if extra is not None:
        cond = cond & extra(left, right)
    lookup = right if right_rows is None else F.broadcast(right)
    return left.join(lookup, cond, "left").drop(right[right_key])


def value_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    value: str,
    right_rows: int,
    spread_by: Sequence[str],
    counted: DataFrame | None = None,
) -> DataFrame:
    """Left join that adds one column, ``value``, of a lookup of known size; every match gives a row.

    A lookup too large for a broadcast is taken apart.  The rows of its few
    repeated keys are broadcast, which multiplies the left rows where they
    stand.  All other keys are unique, so where nobody reads ``value``, Spark
    leaves their join out, and no left row is moved.  Nor is one where whole
    numbers as keys lie so close together that they fit a broadcast once they
    are packed (see :func:`packed`).
    """
    right = right.select(right_key, value)
    if right_rows <= BROADCAST_MAX_ROWS:
        return lookup_join(left, right, left_key, right_key, right_rows=right_rows)
    each = F.struct(F.col(value).alias("_value"))  # a list of plain values would lose those that are NULL
    found = right.where(F.col(right_key).isNotNull()).groupBy(right_key).agg(F.collect_list(each).alias("_rows"))
    repeats = found.where(F.size("_rows") > 1).select(F.col(right_key).alias("_again"), F.inline("_rows")).checkpoint()
    if repeats.count() > BROADCAST_MAX_ROWS:
        hot = hot_keys(left if counted is None else counted, left_key)
        return salted_left_join(left, right, left_key, right_key, hot, spread_by=spread_by)
    marked = left.join(F.broadcast(repeats), F.col(left_key) == F.col("_again"), "left")
    joined = packed_left_join(marked, right, left_key, right_key, value)
    if joined is None:
        hot = hot_keys(left if counted is None else counted, left_key)
        joined = salted_left_join(marked, right, left_key, right_key, hot, spread_by=spread_by, one_each=True)
    found_value = F.when(F.col("_again").isNotNull(), F.col("_value")).otherwise(F.col(value))
    return joined.withColumn(value, found_value).drop("_again", "_value")


def _place(key: str) -> Column:
    """A key's place among the 64 of its block."""
    return F.col(key).bitwiseAND(63).cast("int")


def _bits(n: int, key: str) -> Column:
    return F.call_function("shiftleft", F.lit(n).cast("long"), _place(key))


def packed(lookup: DataFrame, key: str, value: str, least: int) -> DataFrame:
    """A lookup between whole numbers with one row for each block of 64 neighbouring keys that has any.

    ``_held`` has a bit for each key that exists, and ``_values`` their values
    in the order of the keys, less ``least``.  Of a repeated key the smallest
    value is kept.
    """
    one = lookup.where(F.col(key).isNotNull()).groupBy(key).agg((F.min(value) - least).cast("int").alias("value"))
    return one.groupBy(F.shiftright(key, 6).alias("_block")).agg(
        F.bit_or(_bits(1, key)).alias("_held"),
        F.array_sort(F.collect_list(F.struct(_place(key).alias("place"), "value")))["value"].alias("_values"),
    )


def packed_left_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, value: str) -> DataFrame | None:
    """``left`` with the ``value`` of its key, from a :func:`packed` broadcast; None if ``right`` can't be packed well enough."""
    if {left.schema[left_key].dataType, *(f.dataType for f in right.schema)} != {T.LongType()}:
        return None
    least, most = right.agg(F.min(value), F.max(value)).first()
    if least is None or most - least >= 2**31:
        return None
    blocks = packed(right, right_key, value, least).checkpoint()
    if blocks.count() * PACKED_ROW > BROADCAST_MAX_ROWS:
        return None
    blocks = blocks.dropDuplicates(["_block"])  # there are none, but only so does Spark know it and leave out a join that nobody reads
    joined = left.join(F.broadcast(blocks), F.shiftright(left_key, 6) == F.col("_block"), "left")
    before = F.bit_count(F.col("_held").bitwiseAND(F.bitwise_not(_bits(-1, left_key))))
    held = F.col("_held").bitwiseAND(_bits(1, left_key)) != 0
    return joined.withColumn(value, F.when(held, F.get("_values", before) + F.lit(least).cast("long"))).drop(*blocks.columns)


def enrich(
    df: DataFrame,
    lookups: Sequence[tuple[DataFrame, str, str]],
) -> DataFrame:
    """Chain of left joins on text keys: ``(lookup, df_col, lookup_col)``.

    Keys match ignoring case and trailing spaces.  A lookup key that
    repeats multiplies rows; a missing match gives NULLs.
    """
    out = df
    for i, (lookup, col, lookup_col) in enumerate(lookups):
        lk, rk = f"_lk{i}", f"_rk{i}"
        out = text_key(out, col, lk)
        out = lookup_join(out, text_key(lookup, lookup_col, rk).drop(lookup_col), lk, rk).drop(lk)
    return out


def missing_references(child: DataFrame, col: Column, parent_keys: DataFrame, parent_col: Column) -> DataFrame:
    """Child rows whose key is NOT IN the parent keys, with SQL NULL rules.

    With no parent rows, every row is reported.  Otherwise a NULL child key
    never is, and one NULL parent key hides every row.  Evaluated as an anti
    join on distinct parent keys plus two scalar counts of parent rows, never
    as a null-aware broadcast of the whole parent.
    """
    parents = parent_keys.select(parent_col.alias("_pk"))
    rows = parents.select(F.count(F.lit(1))).scalar()
    keys = parents.select(F.count("_pk")).scalar()
    decided = (rows == 0) | (F.col("_ck").isNotNull() & (rows == keys))
    distinct_parents = parents.where(F.col("_pk").isNotNull()).distinct()
    keyed = child.withColumn("_ck", col).where(decided)
    return keyed.join(distinct_parents, F.col("_ck") == F.col("_pk"), "left_anti").drop("_ck")


def orphan_rows(fact: DataFrame, key: str, dim: DataFrame, dim_key: str, dim_rows: int | None = None) -> DataFrame:
    """Fact rows whose key matches no dimension row; NULL keys included.

    ``dim_rows`` is the dimension's row count where it is known: within
    :data:`BROADCAST_MAX_ROWS` its keys are broadcast and no fact row moves.
    """
    keys = sized(dim.select(F.col(dim_key).alias("_dk")).where(F.col("_dk").isNotNull()).distinct(), dim_rows)
    return fact.join(keys, fact[key] == keys["_dk"], "left_anti")
