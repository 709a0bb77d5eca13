"""Linking rows that share a bucket, and the connected components of the links.

Both steps keep their output in proportion to the rows, not to the pairs: a
bucket's rows are compared as matrices inside a task, and what leaves the task
is one line per row, its link count and the smallest id it can reach there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.common import map_arrow, stored

# A comparison gets two tables of bucket members and returns, for each pair,
# whether it is linked, and the number that the pair adds to either side's count.
Compare = Callable[[pa.Table, pa.Table], tuple[np.ndarray, np.ndarray, np.ndarray]]

GROUP = ["bucket", "low", "high"]


def pair_blocks(members: DataFrame, block_rows: int) -> DataFrame:
    """Deal each bucket's members into blocks of about ``block_rows`` and name the pairs of blocks.

    Adds ``low``, ``high`` (the two blocks that meet) and ``own`` (the row's
    block). Buckets with one member have nothing to compare and are left out.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("_n")).where("_n > 1")
    blocks = F.ceil(F.col("_n") / block_rows).cast("int")
    return (members.join(sizes, "bucket")
            .withColumn("_blocks", blocks)
            .withColumn("own", F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int"))
            .withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
            .withColumn("low", F.least("own", "_other"))
            .withColumn("high", F.greatest("own", "_other"))
            .drop("_n", "_blocks", "_other"))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of consecutive rows with equal integer ``keys``, joined across batches."""
    open_rows: list[pa.Table] = []
    open_key = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        columns = [table[k].to_numpy() for k in keys]
        change = np.zeros(len(table), bool)
        for c in columns:
            change[1:] |= c[1:] != c[:-1]
        starts = np.concatenate([[0], np.nonzero(change)[0], [len(table)]])
        for start, end in zip(starts[:-1], starts[1:]):
            key = tuple(int(c[start]) for c in columns)
            if key != open_key and open_rows:
                yield pa.concat_tables(open_rows)
                open_rows = []
            open_key = key
            open_rows.append(table.slice(start, end - start))
    if open_rows:
        yield pa.concat_tables(open_rows)


def smallest_reachable(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows with ids ``left`` and ``right``: the smallest id reachable by ``linked`` pairs."""
    top = np.iinfo(np.int64).max
    while True:
        new_left = np.minimum(left, np.where(linked, right[None, :], top).min(axis=1))
        new_right = np.minimum(right, np.where(linked, new_left[:, None], top).min(axis=0))
        if (new_left == left).all() and (new_right == right).all():
            return left, right
        left, right = new_left, new_right


def link_members(members: DataFrame, compare: Compare, payload: DataFrame | None = None,
                 block_rows: int = 512) -> DataFrame:
    """Compare all members of each bucket; return (id, root, n) for members with a link.

    ``members`` has ``id`` and ``bucket`` (long); ``compare`` reads its further
    columns and those of ``payload``, one row per ``id``, which only members
    that have something to compare are joined with. ``root`` is the smallest id that the member reaches
    within the compared block pair, ``n`` the sum of what its links count.
    An id can come back several times: once for each block pair that links it.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in whole_groups(batches, GROUP):
            own = group["own"].to_numpy()
            low, high = group["low"][0].as_py(), group["high"][0].as_py()
            left = group if low == high else group.filter(pa.array(own == low))
            right = group if low == high else group.filter(pa.array(own == high))
            if not len(left) or not len(right):
                continue
            linked, to_left, to_right = compare(left, right)
            if low == high:
                np.fill_diagonal(linked, False)
                np.fill_diagonal(to_left, 0)
            if not linked.any():
                continue
            ids = [left["id"].to_numpy(), right["id"].to_numpy()]
            roots = smallest_reachable(linked, *ids)
            sides = [(ids[0], roots[0], to_left.sum(axis=1), linked.any(axis=1))]
            if low != high:
                sides.append((ids[1], roots[1], to_right.sum(axis=0), linked.any(axis=0)))
            for own_ids, root, n, keep in sides:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x[keep], pa.int64()) for x in (own_ids, root, n)], names=["id", "root", "n"])

    paired = pair_blocks(members, block_rows)
    if payload is not None:
        paired = paired.join(payload, "id")
    return (paired.repartition(*GROUP).sortWithinPartitions(*GROUP)
            .transform(map_arrow, run, "id long, root long, n long"))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Smallest reachable id of every id that has an edge: (id, component).

    Each round re-links every id's larger neighbours, then its smaller ones,
    to the smallest id among them, until only stars are left. The edge list
    never grows, and each round is written to the shared folder, so memory,
    recovery and the plan's length do not depend on the number of rounds.
    """
    def oriented(x: DataFrame) -> DataFrame:
        return x.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()

    links = stored(oriented(edges.select(F.col(a).alias("a"), F.col(b).alias("b"))), "components")
    while not _only_stars(links):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("_min")).select("a", F.least("a", "_min").alias("_min"))
        links = oriented(both.where("b > a").join(nearest, "a").select(F.col("b").alias("a"), F.col("_min").alias("b")))
        links = stored(links, "components")
        nearest = links.groupBy("a").agg(F.min("b").alias("_min"))
        lower = links.join(nearest, "a").select(F.col("b").alias("a"), F.col("_min").alias("b"))
        links = stored(oriented(lower.unionByName(nearest.select("a", F.col("_min").alias("b")))), "components")
    return (links.select(F.col("a").alias("id"), F.col("b").alias("component"))
            .unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()))


def _only_stars(links: DataFrame) -> bool:
    """True when every id has one smaller neighbour at most and none that has one itself."""
    ends = links.select(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("b").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    seen = ends.groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return seen.where("up > 1 or (up = 1 and down = 1)").isEmpty()
