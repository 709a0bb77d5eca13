"""Sharding by a k-d tree: documents with like metadata share a shard, shards have like sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.common import stored
from cardwatch.llm.numbering import number_rows

# A row's key on its part's split axis: its place in PLACE_BITS bits, then a hash of its id.
PLACE_BITS, TIE_BITS = 26, 36
# A pass of the median search settles this many bits of the key for every part.
DIGIT_BITS = 12
# The search ends when the open rows of each part hold less than this share of its size.
EXACTNESS = 0.001


def with_places(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with each of the text ``columns`` replaced by its value's rank among the distinct values, null first.

    The values are sorted by many tasks. Each task numbers its own, and the counts
    of the tasks before it shift them, so ranks have no gaps.
    """
    for column in columns:
        numbered = stored(rows.select(F.col(column).alias("value")).distinct().repartitionByRange("value").sortWithinPartitions("value")
                          .select("value", F.monotonically_increasing_id().alias("number")), "shard-places")
        task, place = F.shiftright("number", 33), F.col("number").bitwiseAND(F.lit((1 << 33) - 1))
        before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
        starts = numbered.groupBy(task.alias("task")).count().select("task", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
        places = numbered.withColumn("task", task).join(starts, "task").select("value", (F.col("start") + place).alias("place"))
        rows = (rows.join(places, rows[column].eqNullSafe(places["value"]), "left").drop("value", column).withColumnRenamed("place", column))
    return rows


def weighted_cuts(keyed: DataFrame, wants: dict[int, int]) -> dict[int, int]:
    """For each part the key below which rows of total size ``wants[part]`` lie.

    ``keyed`` has ``part``, ``key`` and ``size``. Sizes are summed under the next
    digit of the keys that share the digits found so far; one line per part
    reaches the driver in each pass.
    """
    spark, shift = keyed.sparkSession, PLACE_BITS + TIE_BITS
    found = {part: (0, want, want) for part, want in wants.items()}
    while shift and any(size > EXACTNESS * wants[part] for part, (_, _, size) in found.items()):
        step = min(DIGIT_BITS, shift)
        shift -= step
        known = spark.createDataFrame([(p, prefix, need) for p, (prefix, need, _) in found.items()], "part int, prefix long, need long")
        sums = (keyed.join(F.broadcast(known), "part").where(F.shiftright("key", shift + step) == F.col("prefix"))
                .groupBy("part", "need", F.shiftright("key", shift).alias("digit")).agg(F.sum("size").alias("size")))
        below = F.sum("size").over(Window.partitionBy("part").orderBy("digit")) - F.col("size")
        reached = sums.withColumn("below", below).where("below <= need").groupBy("part", "need").agg(
            F.max(F.struct("digit", "below", "size")).alias("at"))
        for row in reached.collect():
            found[row["part"]] = (row["at"]["digit"], row["need"] - row["at"]["below"], row["at"]["size"])
    return {part: prefix + (2 * need >= size) << shift for part, (prefix, need, size) in found.items()}


def kd_shards(rows: DataFrame, id_column: str, size_column: str, axes: dict[str, Column], shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) to ``rows`` so that total sizes are nearly equal.

    ``axes`` are integers from 0 to 2**48 that say where a row stands. The table
    is split along the axis on which it is widest, at the weighted median, and
    each part again on its own widest axis, until a part is one shard. Widths are
    relative to the whole table. Rows at one place are told apart by a hash of
    their id, so that a place with a third of all rows is split like any other.

    All parts of a level are split together. What is broadcast or collected has
    one line per shard at most.
    """
    names = [f"axis{i}" for i in range(len(axes))]
    tie = F.pmod(F.xxhash64(id_column), F.lit(1 << TIE_BITS))
    placed = stored(rows.select(F.struct("*").alias("row"), F.col(size_column).alias("size"), tie.alias("tie"), F.lit(0).alias("part"),
                                *(place.cast("long").alias(n) for n, place in zip(names, axes.values()))), "shard-tree")
    parts, whole = {0: shards}, None
    while any(n > 1 for n in parts.values()):
        extents = [F.struct(F.min(n).alias("low"), F.max(n).alias("high")).alias(n) for n in names]
        seen = placed.groupBy("part").agg(F.sum("size").alias("size"), *extents).collect()
        whole = whole or {n: max(1, row[n]["high"] - row[n]["low"]) for row in seen for n in names}
        splits, wants = [], {}
        for row in seen:
            part, count = row["part"], parts[row["part"]]
            if count > 1:
                widths = {n: row[n]["high"] - row[n]["low"] for n in names}
                widest = max(names, key=lambda n: widths[n] / whole[n])
                splits.append((part, names.index(widest), row[widest]["low"], float(2**PLACE_BITS / (widths[widest] + 1))))
                wants[part] = row["size"] * (count // 2) // count
        if not splits:
            break
        lines = placed.sparkSession.createDataFrame(splits, "part int, axis int, low long, scale double")
        place = F.floor((F.array(*names)[F.col("axis")] - F.col("low")) * F.col("scale"))
        keyed = placed.join(F.broadcast(lines), "part", "left").withColumn("key", F.shiftleft(place, TIE_BITS) + F.col("tie"))
        cuts = weighted_cuts(keyed.where("key is not null"), wants)
        ends = placed.sparkSession.createDataFrame([(p, c, p + parts[p] // 2) for p, c in cuts.items()], "part int, cut long, upper int")
        above = F.coalesce(F.col("key") >= F.col("cut"), F.lit(False))
        placed = stored(keyed.join(F.broadcast(ends), "part", "left").withColumn(
            "part", F.when(above, F.col("upper")).otherwise(F.col("part"))).select(placed.columns), "shard-tree")
        parts = {p: n for part, count in parts.items()
                 for p, n in ((part, count // 2), (part + count // 2, count - count // 2)) if n}
    return placed.select("row.*", F.col("part").alias("shard"))


def shard_documents(documents: DataFrame, shards: int = 16, id_column: str = "doc_id", text_column: str = "text",
                    source_column: str = "source", lang_column: str = "lang") -> DataFrame:
    """Deal documents into shards of nearly equal bytes whose documents have like source, language and size.

    Returns one row per input row: the id, ``size`` (UTF-8 bytes of the text plus
    one for a separator), ``text_crc32``, ``shard`` and ``slot``, the place in the
    shard, without gaps from 0. A null text counts as empty. Null sources and
    languages stand before all others. An empty table gives no rows. A table with
    fewer rows than shards leaves shards empty. Other columns are not read.
    """
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = documents.select(
        F.col(id_column).alias("id"), (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.col(source_column).cast("string").alias("source"), F.col(lang_column).cast("string").alias("lang"))
    axes = {"source": F.col("source"), "lang": F.col("lang"), "size": (F.log2(F.col("size")) * 1000).cast("long")}
    sharded = kd_shards(with_places(rows, ["source", "lang"]), "id", "size", axes, shards).drop("source", "lang")
    return number_rows(sharded, "shard", ["id"], "slot").withColumnRenamed("id", id_column)
