"""Small helpers shared by the text operators."""

from __future__ import annotations

import os
import struct
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import cardwatch
from cardwatch.session import run_dir
from cardwatch.sources.tables import publish_and_read

# Rows handled at once inside a Python task, so that long texts of one Arrow
# batch are never held as Python objects together.
SLICE_ROWS = 512
# Bytes of a text split into words at once.
TEXT_AT_ONCE = 1 << 20
# Results that a Memory holds before it starts anew.
REMEMBERED = 700_000
# Distinct keys counted together in a task before their counts are handed on.
COUNTED_AT_ONCE = 400_000
# Applications whose executors have this package's modules.
_SHIPPED: set[str] = set()


def pack_ids(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit bytes."""
    return struct.pack(f"<{len(ids)}I", *ids)


class Memory(dict):
    """Results of a function, computed on first use and forgotten when there are too many."""

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        self[key] = value = self.compute(key)
        return value


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    Steps that follow start from these files, so a lost executor costs only
    its running tasks and nothing upstream is computed twice.
    """
    return publish_and_read(df, run_dir(df.sparkSession, name))


def map_arrow(rows: DataFrame, run: Callable, schema: str) -> DataFrame:
    """``rows.mapInArrow`` with this package at hand in the Python workers, wherever they run."""
    _ship_modules(rows.sparkSession.sparkContext)
    return rows.mapInArrow(run, schema)


def _ship_modules(context: SparkContext) -> None:
    """Send the package's modules to the executors, once per application; not if it came by ``--py-files`` itself."""
    folder = Path(cardwatch.__file__).parent
    if context.applicationId in _SHIPPED or not folder.is_dir():
        return
    archive = Path(tempfile.mkdtemp(prefix="cardwatch-modules-"), "cardwatch_modules.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for module in sorted(folder.rglob("*.py")):
            out.write(module, module.relative_to(folder.parent))
    context.addPyFile(str(archive))
    _SHIPPED.add(context.applicationId)


def slices(batches: Iterator[pa.RecordBatch], rows: int = SLICE_ROWS) -> Iterator[pa.RecordBatch]:
    """The same rows in record batches of at most ``rows`` rows."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_parts(text: bytes, size: int = TEXT_AT_ONCE) -> Iterator[bytes]:
    """A text in parts of about ``size`` bytes, cut at spaces."""
    start = 0
    while start < len(text):
        stop = text.find(b" ", start + size)
        stop = len(text) if stop < 0 else stop
        yield text[start:stop]
        start = stop


def word_runs(words: list[bytes], length: int) -> list[bytes]:
    """Every run of ``length`` consecutive words, joined by single spaces."""
    joined = b" ".join(words)
    ends = [end + gaps for gaps, end in enumerate(accumulate(map(len, words)))]
    return [joined[a:b] for a, b in zip([0, *(end + 1 for end in ends)], ends[length - 1:])]


def id_bucket(id_column: str, buckets: int) -> Column:
    """CRC-32 of the id's decimal text, modulo ``buckets``: a fixed split that any tool can repeat."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % buckets


def share_file(spark: SparkSession, path: str) -> Broadcast[str]:
    """Content of a small text file on the submitting machine, sent once to every executor."""
    with open(path, encoding="utf-8") as file:
        return spark.sparkContext.broadcast(file.read())


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
