"""Gapless row numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_rows(rows: DataFrame, group: str, order: list[str], name: str, cells: int = 256) -> DataFrame:
    """Add ``name``: numbers 0, 1, 2, ... without gaps within each value of ``group``.

    A group is dealt into ``cells`` parts by a hash of ``order``. Parts are
    numbered on their own and then shifted by the count of the parts before
    them, so a group that holds a third of all rows is sorted by many tasks.
    ``order`` names columns that tell the rows of a group apart; rows equal in
    all of them get consecutive numbers in no particular order. ``rows`` is
    read twice and has to give the same rows each time. ``group`` is not null.
    """
    dealt = rows.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)).cast("int"))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    shifts = dealt.groupBy(group, "_cell").agg(F.count("*").alias("_rows")).select(
        group, "_cell", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_shift"))
    within = Window.partitionBy(group, "_cell").orderBy(*order)
    return (dealt.withColumn("_place", F.row_number().over(within) - 1)
            .join(shifts, [group, "_cell"])
            .withColumn(name, F.col("_shift") + F.col("_place"))
            .drop("_cell", "_place", "_shift"))
