"""Running values over ordered groups of any size.

A plain window puts a whole group into one task. Here rows are dealt out in
ranges of the group keys and the order together, so a large group, ties
included, spreads over as many tasks as its rows need. Each task works on its
own part of a group; what the earlier parts add comes from a table with one row
for each group that continues in the next range. There are fewer of those than
ranges, so that table is safe to broadcast. Keys must not be null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quire.session import as_table


def in_ranges(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """`df` dealt out in ranges of `keys`, then `order`; _part numbers the ranges."""
    return as_table(df.repartitionByRange(*keys, *order).withColumn("_part", F.spark_partition_id()))


def from_earlier_parts(parts: DataFrame, keys: list[str], value: Column, combine) -> DataFrame:
    """keys, _part, _before: `value` of each earlier part of a group, combined."""
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = parts.groupBy(*keys, "_part").agg(value.alias("_value"))
    before = per_part.select(*keys, "_part", combine("_value").over(earlier).alias("_before"))
    return F.broadcast(before.where(F.col("_before").isNotNull()))


def number_within(df: DataFrame, keys: list[str], order: list, out: str = "rank") -> DataFrame:
    """Add `out` = 1, 2, ... within each group of `keys` in the given order."""
    parts = in_ranges(df, keys, order)
    before = from_earlier_parts(parts, keys, F.count("*"), F.sum)
    local = parts.withColumn(out, F.row_number().over(Window.partitionBy(*keys, "_part").orderBy(*order)))
    number = F.col(out) + F.coalesce("_before", F.lit(0))
    return local.join(before, [*keys, "_part"], "left").select(*df.columns, number.cast("bigint").alias(out))


def sum_up_to(df: DataFrame, keys: list[str], order: str, value: str, out: str) -> DataFrame:
    """Add `out` = sum(value) over rows of the same keys with an equal or smaller `order`."""
    parts = in_ranges(df, keys, [order])
    before = from_earlier_parts(parts, keys, F.sum(value), F.sum)
    local = parts.withColumn(out, F.sum(value).over(Window.partitionBy(*keys, "_part").orderBy(order)))
    total = F.col(out) + F.coalesce("_before", F.lit(0))
    return local.join(before, [*keys, "_part"], "left").select(*df.columns, total.alias(out))


def max_before(df: DataFrame, keys: list[str], order: str, value: str, out: str) -> DataFrame:
    """Add `out` = max(value) over rows of the same keys with a strictly smaller numeric `order`."""
    parts = in_ranges(df, keys, [order])
    before = from_earlier_parts(parts, keys, F.max(value), F.max)
    smaller = Window.partitionBy(*keys, "_part").orderBy(order).rangeBetween(Window.unboundedPreceding, -1)
    local = parts.withColumn(out, F.max(value).over(smaller))
    return local.join(before, [*keys, "_part"], "left").select(*df.columns, F.greatest(out, "_before").alias(out))


def with_next(df: DataFrame, keys: list[str], order: list[str], columns: list[str], out: str) -> DataFrame:
    """Add `out` = a struct of `columns` of the next row of the same keys, null for the last."""
    parts = in_ranges(df, keys, order)
    row = F.struct(*columns)
    firsts = parts.groupBy(*keys, "_part").agg(F.min_by(row, F.struct(*order)).alias("_first"))
    later = firsts.select(*keys, "_part", F.lead("_first").over(Window.partitionBy(*keys).orderBy("_part")).alias("_later"))
    local = parts.withColumn(out, F.lead(row).over(Window.partitionBy(*keys, "_part").orderBy(*order)))
    joined = local.join(F.broadcast(later.where(F.col("_later").isNotNull())), [*keys, "_part"], "left")
    return joined.select(*df.columns, F.coalesce(out, "_later").alias(out))


def as_of(df: DataFrame, events: DataFrame, keys: list[str], at: str, value: str) -> DataFrame:
    """Add `value`: the greatest value of the events (keys, at, value) of the same keys up to `at`, null if there is none yet.

    Both tables are merged in the order of `at`, and the greatest value so far
    is carried on. An event at the very moment of a row counts for it.
    """
    rows = df.withColumn(value, F.lit(None).cast(events.schema[value].dataType)).withColumn("_row", F.lit(True))
    merged = rows.unionByName(events.select(*keys, at, value), allowMissingColumns=True)
    parts = in_ranges(merged, keys, [at])
    before = from_earlier_parts(parts, keys, F.max(value), F.max)
    so_far = F.max(value).over(Window.partitionBy(*keys, "_part").orderBy(at))
    joined = parts.withColumn("_so_far", so_far).where("_row").join(before, [*keys, "_part"], "left")
    return joined.select(*df.columns, F.greatest("_so_far", "_before").alias(value))
