"""Near-duplicate texts by SimHash fingerprints and an index on their byte positions."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.common import map_arrow, slices, stored, word_runs
from cardwatch.llm.links import connected_components, link_members

SEED = 42
BYTES = 8
# Byte positions are indexed in pairs: positions 0-1, 2-3, 4-5 and 6-7.
PAIRS = 4
BITS_AT_ONCE = 1 << 16


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64-bit SimHash of a UTF-8 text.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A bit is set when more than half of the shingles' XXH64 hashes have it. A
    text shorter than one shingle is hashed whole; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = word_runs(words, min(shingle_words, len(words)))
    hashes = [xxhash.xxh64_intdigest(x, SEED) for x in shingles]
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), BITS_AT_ONCE):
        part = np.array(hashes[start:start + BITS_AT_ONCE], dtype="<u8").view(np.uint8).reshape(-1, BYTES)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes), bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """(id, fingerprint) of every whole text; the fingerprint's 64 bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bits = [fingerprint(x or b"", shingle_words) for x in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(np.array(bits, np.uint64).view(np.int64))], names=["id", "fingerprint"])

    return documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("binary").alias("text")
                            ).transform(map_arrow, run, "id long, fingerprint long")


def position_index(classes: DataFrame, max_distance: int) -> DataFrame:
    """Postings (id, fingerprint, bucket) under sets of byte positions and the bytes there.

    ``max_distance`` differing bits touch as many of the four position pairs at
    most, so fingerprints within that distance agree on all the others and meet
    under at least one set. Single bytes would do too, but each of their lists
    holds a 256th of all fingerprints.
    """
    byte_pair = [F.shiftrightunsigned("fingerprint", 16 * i).bitwiseAND(0xFFFF) for i in range(PAIRS)]
    sets = list(combinations(range(PAIRS), PAIRS - max_distance))
    postings = F.array(*(F.xxhash64(F.lit(n), *(byte_pair[i] for i in chosen)) for n, chosen in enumerate(sets)))
    return classes.select("id", "fingerprint", F.explode(postings).alias("bucket"))


def near_duplicate_texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """Link texts whose fingerprints differ in ``max_distance`` bits or fewer (0 to 3).

    Returns one row per input row: the id, ``fingerprint`` (16 lower-case hex
    digits) and ``component_id``, the smallest id reachable by links.

    Equal fingerprints are handled as one. Candidates come from an index on byte
    positions. For each candidate pair the equal bytes at equal positions are
    counted; a pair within the distance has at least 8 - ``max_distance`` of
    them, and only pairs that reach this are verified bit by bit.

    Null and empty texts, and texts of white space, have fingerprint 0 and are
    linked like any other. An empty table gives no rows. Other columns are not
    read. ``id_column`` is an integer without nulls.
    """
    if not 0 <= max_distance < PAIRS:
        raise ValueError(f"max_distance must be 0 to {PAIRS - 1}")
    marked = stored(fingerprints(documents, id_column, text_column, shingle_words), "fingerprints")
    classes = marked.groupBy("fingerprint").agg(F.min("id").alias("id"))

    def by_bits(left: pa.Table, right: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        a, b = (x["fingerprint"].to_numpy().view(np.uint64) for x in (left, right))
        differ = a[:, None] ^ b[None, :]
        shared_bytes = (differ.view(np.uint8).reshape(*differ.shape, BYTES) == 0).sum(axis=2)
        candidate = shared_bytes >= BYTES - max_distance
        linked = candidate & (np.bitwise_count(differ) <= max_distance)
        return linked, linked.astype(np.int64), linked.astype(np.int64)

    links = link_members(position_index(classes, max_distance), by_bits).where("id <> root")
    components = connected_components(links, "id", "root")
    found = classes.join(components, "id", "left").select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return marked.join(found, "fingerprint").select(F.col("id").alias(id_column), digits.alias("fingerprint"), "component_id")
