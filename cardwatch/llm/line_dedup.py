"""Removal of boilerplate lines: lines that recur on many distinct sites."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.common import stored

# Registers of a sketch as a power of two; its standard error is 1.04 / sqrt(registers).
SKETCH_BITS = 10


def line_key(line: Column) -> Column:
    """64-bit hash of a line without outer white space; null for a line without a word."""
    bare = F.btrim(line, F.lit(" \t\r\x0b\x0c"))
    return F.when(bare != "", F.xxhash64(bare))


def boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """(line, first): keys on ``min_sites`` distinct sites or more, with the smallest id that has them.

    ``lines`` has ``line``, ``site`` and ``id``. One HyperLogLog sketch per line
    counts its sites; sketches merge while they are aggregated, so a line of a
    third of all documents is no task's burden. Only lines whose estimate is so
    near the threshold that the sketch could be wrong get an exact count.
    """
    error = math.ceil(4 * 1.04 / math.sqrt(2**SKETCH_BITS) * min_sites)
    spread = stored(
        lines.groupBy("line").agg(F.hll_sketch_agg("site", SKETCH_BITS).alias("sites"), F.min("id").alias("first"))
        .select("line", "first", F.hll_sketch_estimate("sites").alias("estimate"))
        .where(F.col("estimate") >= min_sites - error), "line-spread")
    near = spread.where(F.col("estimate") < min_sites + error)
    exact = (lines.join(near.select("line"), "line", "left_semi").select("line", "site").distinct()
             .groupBy("line").count().where(F.col("count") >= min_sites))
    return (spread.where(F.col("estimate") >= min_sites + error).select("line", "first")
            .unionByName(near.join(exact, "line", "left_semi").select("line", "first")))


def remove_boilerplate(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       site_column: str = "source", min_sites: int = 5) -> DataFrame:
    """Drop lines found on ``min_sites`` distinct sites or more, but for their first occurrence.

    Returns the input rows and columns with the shortened text, plus
    ``n_lines`` and ``n_removed``. The document with the smallest id keeps a
    boilerplate line, once, so the text survives in one place; the order of the
    other lines stays. Lines are equal when they agree without outer white space.

    Lines without a word are never counted or removed. A null text stays null
    with 0 lines. A null site counts as one more site. An empty table gives no
    rows. ``id_column`` is not null; where rows repeat an id, each of them keeps
    the lines that the id is first for. Input columns named ``n_lines`` or
    ``n_removed`` are replaced.
    """
    keys = F.transform(F.split(text_column, "\n"), line_key)
    site = F.coalesce(F.col(site_column).cast("string"), F.lit("\0"))
    rows = stored(documents.select(F.col(id_column).alias("id"), site.alias("site"), F.posexplode(keys).alias("at", "line"))
                  .where("line is not null"), "line-keys")
    common = boilerplate_lines(rows.drop("at"), min_sites)
    places = F.sort_array(F.collect_set("at"))
    hits = (rows.join(common, "line").groupBy("id", "line").agg(places.alias("at"), F.first("first").alias("first"))
            .select("id", F.when(F.col("id") == F.col("first"), F.slice("at", 2, F.size("at"))).otherwise(F.col("at")).alias("at"))
            .groupBy("id").agg(F.sort_array(F.flatten(F.collect_list("at"))).alias("removed")))

    whole = documents.select(F.struct("*").alias("row"), F.col(id_column).alias("id"))
    text = F.col("row").getField(text_column)
    joined = whole.join(hits, "id", "left").withColumn("removed", F.coalesce("removed", F.array().cast("array<int>")))
    columns = {c: F.col("row").getField(c) for c in documents.columns}
    columns[text_column] = F.when(F.size("removed") == 0, text).otherwise(_without(F.split(text, "\n"), F.col("removed")))
    columns["n_lines"] = F.when(text.isNull(), 0).otherwise(F.size(F.split(text, "\n"))).cast("long")
    columns["n_removed"] = F.size("removed").cast("long")
    return joined.select(*(value.alias(name) for name, value in columns.items()))


def _without(lines: Column, removed: Column) -> Column:
    """Join the lines that lie between the sorted ``removed`` positions."""
    def between(lines: Column) -> Column:
        cuts = F.concat(F.array(F.lit(-1)), removed, F.array(F.size(lines)))
        runs = F.transform(F.arrays_zip(F.slice(cuts, 1, F.size(cuts) - 1).alias("a"), F.slice(cuts, 2, F.size(cuts) - 1).alias("b")),
                           lambda cut: F.slice(lines, cut["a"] + 2, cut["b"] - cut["a"] - 1))
        return F.array_join(F.flatten(runs), "\n")

    return F.transform(F.array(lines), between)[0]
