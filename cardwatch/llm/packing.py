"""Packing of documents into training sequences of a fixed length."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.common import map_arrow, share_file, slices, stored
from cardwatch.llm.numbering import number_rows
from cardwatch.llm.subwords import word_ids


def token_pieces(documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 1,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut those over ``capacity`` ids.

    Returns (id, piece, start, length, ids_crc32), one row per piece. A null
    text counts as empty and is one piece with the end id alone.
    """
    shared = share_file(documents.sparkSession, tokenizer_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_ids(shared.value), np.array([end_id], "<u4").tobytes()
        for batch in slices(batches):
            rows: list[tuple] = []
            for key, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist()):
                ids = encoder.of_text(text or b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at:at + 4 * capacity]
                    rows.append((key, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            types = [batch["id"].type, pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)],
                                             names=["id", "piece", "start", "length", "ids_crc32"])

    id_type = documents.schema[id_column].dataType.simpleString()
    return documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text")).transform(map_arrow, run, f"id {id_type}, piece int, start long, length long, ids_crc32 long")


@dataclass(frozen=True)
class Pattern:
    """Lengths that share a sequence, and how many sequences are filled that way."""

    lengths: tuple[int, ...]
    times: int


class Gaps:
    """Finds available lengths whose sum is exactly a gap: one, two or three of them."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts

    def fill(self, gap: int) -> tuple[int, ...]:
        """Lengths that fill ``gap`` exactly, fewest first and longest first, or none."""
        counts = self.counts
        if counts[gap]:
            return (gap,)
        pair = self._pair(gap)
        if pair:
            return pair
        third = np.nonzero(counts[:gap - 1])[0][::-1]
        for c in third[third >= -(-gap // 3)].tolist():
            pair = self._pair(gap - c, c)
            if pair:
                return (c, *pair)
        return ()

    def _pair(self, total: int, longest: int | None = None) -> tuple[int, ...]:
        """Two available lengths of sum ``total``, none over ``longest``, and spare ones where they repeat."""
        counts, half = self.counts, -(-total // 2)
        top = min(total - 1, longest or total - 1)
        if top < half:
            return ()
        larger = np.arange(top, half - 1, -1)
        need_a = 1 + (larger == longest if longest else 0)
        both = (counts[larger] >= need_a) & (counts[total - larger] > 0)
        both &= (2 * larger != total) | (counts[larger] >= need_a + 1)
        at = int(both.argmax())
        return (int(larger[at]), int(total - larger[at])) if both[at] else ()


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[Pattern]:
    """Choose which lengths share sequences, from the number of pieces of each length.

    Longest first. Each time, lengths that complete the sequence exactly are
    looked up, first one, then two, then three of them. If there are none, the
    longest piece that fits goes in (best fit) and the rest of the gap is looked
    up again. A choice is repeated while all its lengths last, so the work and
    the result depend on ``capacity`` and not on the number of pieces.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in histogram.items():
        counts[length] = n
    gaps, patterns = Gaps(counts), []
    for length in range(capacity, 0, -1):
        while counts[length]:
            chosen, gap = [length], capacity - length
            counts[length] -= 1
            while gap:
                more = gaps.fill(gap)
                if not more:
                    fits = np.nonzero(counts[:gap + 1])[0]
                    if not len(fits):
                        break
                    more = (int(fits[-1]),)
                for x in more:
                    counts[x] -= 1
                    chosen.append(x)
                    gap -= x
            uses = {x: chosen.count(x) for x in chosen}
            again = min(int(counts[x]) // n for x, n in uses.items())
            for x, n in uses.items():
                counts[x] -= n * again
            patterns.append(Pattern(tuple(chosen), 1 + again))
    return patterns


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Give every piece a sequence and its offset there: adds ``sequence_id`` and ``offset``.

    ``pieces`` has ``id``, ``piece`` and ``length`` (1 to ``capacity``). Only the
    number of pieces of each length reaches the driver, ``capacity`` numbers at
    most. Pieces of a length are numbered, and ranges of those numbers stand for
    the places that the plan has for that length.
    """
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    used, sequence = {n: 0 for n in histogram}, 0
    places = []  # length, first number, first sequence, sequences, offset
    for pattern in plan_sequences(histogram, capacity):
        offset = 0
        for length in pattern.lengths:
            places.append((length, used[length], sequence, pattern.times, offset))
            used[length] += pattern.times
            offset += length
        sequence += pattern.times
    table = np.array(sorted(places), np.int64).reshape(-1, 5)
    shared, columns = pieces.sparkSession.sparkContext.broadcast(table), pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        starts = np.searchsorted(table[:, 0], np.arange(capacity + 2))
        for batch in batches:
            length, number = (np.asarray(batch[c]).astype(np.int64) for c in ("length", "_number"))
            at = np.empty(len(length), np.int64)
            for n in np.unique(length):
                ours, own = slice(starts[n], starts[n + 1]), length == n
                at[own] = starts[n] + np.searchsorted(table[ours, 1], number[own], side="right") - 1
            place = table[at]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(place[:, 2] + number - place[:, 1]), pa.array(place[:, 4])],
                names=[*columns, "sequence_id", "offset"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema), "sequence_id long, offset long"])
    return number_rows(pieces, "length", ["id", "piece"], "_number").select(*columns, "_number").transform(map_arrow, run, schema)


def pack_documents(documents: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenize all documents and pack them into as few sequences of ``capacity`` ids as the plan finds.

    Returns one row per piece: the id, ``piece``, ``start``, ``length``,
    ``ids_crc32``, ``sequence_id`` and ``offset``. Documents are cut only when
    they are longer than a sequence. Null and empty texts are the end id alone;
    rows that repeat are packed each. An empty table gives no rows. Other
    columns are not read.
    """
    pieces = stored(token_pieces(documents, tokenizer_path, capacity, end_id, id_column, text_column), "pieces")
    return pack_pieces(pieces, capacity).withColumnRenamed("id", id_column)
