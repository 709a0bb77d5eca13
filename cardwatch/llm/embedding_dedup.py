"""Near-duplicate vectors: sign hashes of random hyperplanes, exact cosine, components."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.common import map_arrow, stored
from cardwatch.llm.links import connected_components, link_members


def table_count(min_cosine: float, bits: int, miss_rate: float) -> int:
    """Hash tables needed so that a pair at ``min_cosine`` shares none with ``miss_rate`` at most."""
    same_side = 1 - math.acos(min_cosine) / math.pi
    return max(1, math.ceil(math.log(miss_rate) / math.log(1 - same_side**bits)))


def unit_rows(vectors: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """Vectors of equal length as rows of norm 1, in double precision."""
    values = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    rows = np.asarray(values.flatten(), dtype=np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_duplicate_vectors(vectors: DataFrame, id_column: str, vector_column: str, label_column: str,
                           min_cosine: float = 0.98, bits: int = 16, miss_rate: float = 1e-6,
                           seed: int = 20) -> DataFrame:
    """Link vectors of equal label whose cosine is ``min_cosine`` or more.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links, itself
    included) and ``kept`` (it is that smallest id).

    Equal vectors are compared once and counted as often as they occur. The
    signs of random projections put the rest into ``bits``-bit buckets of
    several tables; their number follows from ``miss_rate``, the chance that a
    pair right at the threshold meets in no table. Pairs that meet are
    verified by exact cosine, and count in the first table where they meet.

    Null labels, null or empty vectors, zero vectors and vectors with null or
    non-finite components link with nothing and keep their own component.
    Vectors of different length never link. An empty table gives no rows.
    Other columns are not read. ``id_column`` is an integer without nulls; rows
    that repeat an id count as further vectors of that id.
    """
    tables = table_count(min_cosine, bits, miss_rate)
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).alias("label"),
                          F.col(vector_column).alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("label").isNotNull() & F.coalesce(sound, F.lit(False)) & F.exists("vector", lambda x: x != 0)
    distinct = rows.where(usable).groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))

    def sign_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        weights = 1 << np.arange(bits, dtype=np.int64)
        for batch in batches:
            sizes = np.asarray(batch["size"])
            for size in np.unique(sizes).tolist():
                part = batch.filter(pa.array(sizes == size))
                if size not in planes:
                    planes[size] = np.random.default_rng([seed, size]).standard_normal((size, tables * bits))
                side = (unit_rows(part["vector"], size) @ planes[size] > 0).reshape(-1, tables, bits)
                hashes = (side @ weights).astype(np.int32)
                lists = pa.ListArray.from_arrays(
                    np.arange(0, hashes.size + 1, tables, dtype=np.int32), pa.array(hashes.ravel()))
                yield pa.RecordBatch.from_arrays(
                    [part[c] for c in ("id", "label", "copies", "vector", "size")] + [lists],
                    names=["id", "label", "copies", "vector", "size", "hashes"])

    label_type = vectors.schema[label_column].dataType.simpleString()
    vector_type = vectors.schema[vector_column].dataType.simpleString()
    classes = stored(
        distinct.withColumn("size", F.size("vector")).select("id", "label", "copies", "vector", "size").transform(map_arrow, sign_hashes, f"id long, label {label_type}, copies long, vector {vector_type}, size int, hashes array<int>"),
        "vector-classes")

    members = classes.select("id", "label", "size", F.posexplode("hashes").alias("at", "hash")).select(
        "id", "at", F.xxhash64("label", "size", "at").alias("space"), F.xxhash64("at", "hash", "size", "label").alias("bucket"))

    def by_cosine(left: pa.Table, right: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        spaces = [x["space"].to_numpy() for x in (left, right)]
        linked = np.zeros((len(left), len(right)), bool)
        to_left, to_right = np.zeros(linked.shape, np.int64), np.zeros(linked.shape, np.int64)
        for space in np.unique(spaces[0]):  # one, unless two buckets got the same 64-bit name
            mine = [np.nonzero(x == space)[0] for x in spaces]
            if not len(mine[1]):
                continue
            parts = [x.take(pa.array(m)) for x, m in zip((left, right), mine)]
            at, size = parts[0]["at"][0].as_py(), parts[0]["size"][0].as_py()
            i, j = np.nonzero(unit_rows(parts[0]["vector"], size) @ unit_rows(parts[1]["vector"], size).T >= min_cosine)
            hashes = [x["hashes"].combine_chunks().flatten().to_numpy().reshape(-1, tables) for x in parts]
            first = np.ones(len(i), bool)
            for earlier in range(at):
                first &= hashes[0][i, earlier] != hashes[1][j, earlier]
            counts = [x["copies"].to_numpy() for x in parts]
            cells = mine[0][i], mine[1][j]
            linked[cells] = True
            to_left[cells] = counts[1][j] * first
            to_right[cells] = counts[0][i] * first
        return linked, to_left, to_right

    links = stored(link_members(members, by_cosine, classes.select("id", "copies", "vector", "size", "hashes")), "vector-links")
    components = connected_components(links, "id", "root")
    counted = links.groupBy("id").agg(F.sum("n").alias("n"))
    found = (classes.join(counted, "id", "left").join(components, "id", "left")
             .select("label", "vector", (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "id").alias("component_id")))
    out = rows.join(found, ["label", "vector"], "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                      component.alias("component_id"), (F.col("id") == component).alias("kept"))
