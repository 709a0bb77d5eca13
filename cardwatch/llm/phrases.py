"""Phrases whose words go together more often than their parts do alone."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardwatch.llm.common import map_arrow, slices, stored, text_parts
from cardwatch.llm.numbering import number_rows
from cardwatch.llm.quotient_filter import QUOTIENT_BITS, Counts, from_filter, merged, permuted, to_filters

# Characters that end a piece of text; no phrase goes across.
ENDS = b".,;:!?\n\x0b\x0c\r"
END = b"."
TO_PIECES = bytes(END[0] if c in ENDS else c for c in bytes(range(256)).lower())
SPACED_END = b" . "
# Words coded together with one dictionary, those in one row of a chunk, and n-grams counted together.
CHUNK_WORDS = 4_000_000
PIECE_WORDS = 100_000
GRAMS_AT_ONCE = 1_000_000
# N-grams that a merging task holds, about.
GRAMS_PER_SHARD = 4_000_000
# A table of 2 ** TABLE_BITS bits tells which pairs of words may be frequent.
TABLE_BITS = 26
UNKNOWN_LANGUAGE = "und"
CODED = "chunk long, piece int, lang string, codes binary, word binary, code int, n long"
# Dictionary entries handed on together.
ENTRIES_AT_ONCE = 50_000


def tokens(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text in order, ``END`` between pieces; a long text in parts."""
    return (part.replace(END, SPACED_END).split() for part in text_parts(text.translate(TO_PIECES)))


def code_words(documents: DataFrame, lang_column: str, text_column: str) -> DataFrame:
    """Texts as numbers, in chunks of one language, each with a dictionary of its own.

    A chunk has a row per distinct word with its code and count, and numbered
    rows of ``codes``, each with ``PIECE_WORDS`` codes and the three that follow.
    Code 0 ends a piece of text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = count(TaskContext.get().partitionId() << 32)
        words: dict[str, defaultdict[bytes, int]] = {}
        codes: dict[str, list[np.ndarray]] = defaultdict(list)
        held = 0

        def finished() -> Iterator[pa.RecordBatch]:
            for lang, known in words.items():
                chunk, coded = next(chunks), np.concatenate(codes[lang])
                n = np.bincount(coded, minlength=len(known))
                columns = {"chunk": pa.array(np.full(len(known), chunk)), "piece": pa.nulls(len(known), pa.int32()),
                           "lang": pa.array([lang] * len(known), pa.string()), "codes": pa.nulls(len(known), pa.binary()),
                           "word": pa.array(known, pa.binary()), "code": pa.array(known.values(), pa.int32()), "n": pa.array(n)}
                yield from slices([pa.RecordBatch.from_pydict(columns).slice(1)], ENTRIES_AT_ONCE)
                for piece, at in enumerate(range(0, len(coded), PIECE_WORDS)):
                    part = coded[at:at + PIECE_WORDS + 3]
                    yield pa.RecordBatch.from_pydict({
                        "chunk": [chunk], "piece": pa.array([piece], pa.int32()), "lang": [lang], "codes": pa.array([pa.compress(part, "zstd", asbytes=True)], pa.binary()),
                        "word": pa.nulls(1, pa.binary()), "code": pa.nulls(1, pa.int32()), "n": pa.array([len(part)])})
            words.clear()
            codes.clear()

        for batch in slices(batches):
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                known = words.get(lang)
                if known is None:
                    known = words[lang] = defaultdict(count(1).__next__, {END: 0})
                codes[lang].append(np.zeros(1, np.int32))
                for part in tokens(text):
                    codes[lang].append(np.fromiter(map(known.__getitem__, part), np.int32, len(part)))
                    held += len(part)
            if held >= CHUNK_WORDS:
                yield from finished()
                held = 0
        yield from finished()

    texts = documents.select(F.coalesce(F.col(lang_column).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
                             F.coalesce(F.col(text_column).cast("binary"), F.lit(b"")).alias("text"))
    return texts.transform(map_arrow, run, CODED)


def count_words(entries: DataFrame, min_count: int) -> DataFrame:
    """(lang, word, n, places) from the chunks' dictionaries.

    ``places`` says which chunks hold a word and under which code, for words
    found ``min_count`` times or more; for rarer ones it is null.
    """
    counted = entries.groupBy("lang", "word").agg(F.sum("n").alias("n"), F.collect_list(F.struct("chunk", "code")).alias("places"))
    return counted.withColumn("places", F.when(F.col("n") >= min_count, F.col("places")))


def number_words(coded: DataFrame, words: DataFrame) -> DataFrame:
    """The chunks' pieces as (ids, n) with the id of each frequent word, 0 for any other.

    ``words`` has an id and the places of each frequent word. A chunk's dictionary
    and pieces meet in one task as sorted rows, so that none is ever one large row.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, ids = None, np.zeros(0, np.uint32)

        def place_for(codes: np.ndarray) -> None:
            ids.resize(max(len(ids), int(codes.max()) + 1), refcheck=False)

        for batch in slices(batches, ENTRIES_AT_ONCE):
            chunk, is_entry = np.asarray(batch["chunk"]), np.asarray(batch["piece"].is_null())
            changes = np.flatnonzero((chunk[1:] != chunk[:-1]) | (is_entry[1:] != is_entry[:-1])) + 1
            for start, stop in zip([0, *changes], [*changes, len(chunk)]):
                rows = batch.slice(start, stop - start)
                if chunk[start] != at:
                    at, ids = chunk[start], np.zeros(0, np.uint32)
                if is_entry[start]:
                    codes = np.asarray(rows["code"])
                    place_for(codes)
                    ids[codes] = np.asarray(rows["id"])
                    continue
                for packed, n in zip(rows["codes"], rows["n"].to_pylist()):
                    codes = np.frombuffer(pa.decompress(packed.as_buffer(), 4 * n, "zstd"), np.int32)
                    place_for(codes)
                    yield pa.RecordBatch.from_pydict({"ids": pa.array([pa.compress(ids[codes], "zstd", asbytes=True)], pa.binary()), "n": pa.array([n])})

    entries = words.select("id", F.inline("places"))
    pieces = coded.where("piece is not null").select("chunk", "piece", "codes", "n")
    dealt = pieces.unionByName(entries, allowMissingColumns=True).repartition("chunk").sortWithinPartitions("chunk", F.asc_nulls_first("piece"))
    return dealt.transform(map_arrow, run, "ids binary, n long")


def count_grams(pieces: DataFrame, lengths: tuple[int, ...], shards: int, min_count: int, pairs: bytes | None = None) -> DataFrame:
    """(ids, n) of every n-gram of these lengths found ``min_count`` times or more; with ``table`` rows for pairs.

    Each task counts its n-grams in quotient filters; those of one range of
    quotients are merged in one task. With ``pairs``, the table of frequent word
    pairs, n-grams with a pair that is surely rare are left out early: they
    cannot be frequent themselves.
    """
    table = None if pairs is None else pieces.sparkSession.sparkContext.broadcast(pairs)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {n: [] for n in lengths}

        def filters(length: int) -> pa.RecordBatch:
            parts = held[length]
            made = list(to_filters(Counts.of(*map(np.concatenate, zip(*parts))), length, shards)) if parts else []
            parts.clear()
            return pa.RecordBatch.from_pydict({"length": pa.array([length] * len(made), pa.int32()), "shard": pa.array([s for s, _ in made], pa.int32()),
                                               "filter": pa.array([f for _, f in made], pa.binary())})

        for batch in batches:
            for packed, size in zip(batch["ids"], batch["n"].to_pylist()):
                # Pieces overlap by three words, and an n-gram belongs to the piece it starts in.
                w = np.frombuffer(pa.decompress(packed.as_buffer(), 4 * size, "zstd"), np.uint32).astype(np.uint64)
                pair = w[:-1] << np.uint64(32) | w[1:]
                usable = (w[:-1] > 0) & (w[1:] > 0)
                if table is not None:
                    usable[usable] = _in_table(table.value, pair[usable])
                for length in lengths:
                    starts = np.flatnonzero(reduce(np.logical_and, (usable[k:max(0, len(usable) - length + 2 + k)] for k in range(length - 1))))
                    starts = starts[starts < PIECE_WORDS]
                    rest = np.zeros(len(starts), np.uint64)
                    for k in range(2, length):
                        rest |= w[starts + k] << np.uint64(32 * (3 - k))
                    held[length].append((pair[starts], rest))
                    if sum(len(a) for a, _ in held[length]) >= GRAMS_AT_ONCE:
                        yield filters(length)
        for length in lengths:
            yield filters(length)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, parts = None, []

        def counted() -> pa.RecordBatch:
            length, shard = at
            counts = merged(parts)
            counts = counts.where(counts.n >= min_count)
            ids = counts.words()[:, :length]
            lists = pa.ListArray.from_arrays(np.arange(0, ids.size + 1, length, np.int32), ids.ravel())
            bits = _table_part(counts.key, shard, shards) if length == 2 else b""
            return pa.RecordBatch.from_pydict({
                "ids": pa.concat_arrays([lists, pa.nulls(1, lists.type)]), "n": pa.array(np.append(counts.n, 0)),
                "shard": pa.array([None] * len(counts.n) + [shard], pa.int32()), "bits": pa.array([None] * len(counts.n) + [bits], pa.binary())})

        for batch in batches:
            for length, shard, data in zip(*(batch[c].to_pylist() for c in ("length", "shard", "filter"))):
                if (length, shard) != at and parts:
                    yield counted()
                    parts.clear()
                at = length, shard
                parts.append(from_filter(data, length, shard, shards))
        if parts:
            yield counted()

    filters = pieces.transform(map_arrow, build, "length int, shard int, filter binary")
    dealt = filters.repartition(shards * len(lengths), "length", "shard").sortWithinPartitions("length", "shard")
    return dealt.transform(map_arrow, merge, "ids array<long>, n long, shard int, bits binary")


def _places(key: np.ndarray) -> np.ndarray:
    return (key >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


def _in_table(table: bytes, pairs: np.ndarray) -> np.ndarray:
    at = _places(permuted(pairs, np.zeros(1, np.uint64)))
    return np.frombuffer(table, np.uint8)[at >> 3] >> (at & 7).astype(np.uint8) & 1 > 0


def _table_part(keys: np.ndarray, shard: int, shards: int) -> bytes:
    """The table's bits for one range of quotients."""
    size = 2**TABLE_BITS // shards
    bits = np.zeros(size, np.uint8)
    bits[_places(keys) - shard * size] = 1
    return np.packbits(bits, bitorder="little").tobytes()


def _pair_table(pairs: DataFrame, shards: int) -> bytes:
    """Put the table together on the submitting machine; its size does not depend on the data."""
    parts = {r["shard"]: bytes(r["bits"]) for r in pairs.where("bits is not null").select("shard", "bits").toLocalIterator()}
    return b"".join(parts.get(shard, bytes(2**TABLE_BITS // shards // 8)) for shard in range(shards))


def _exact(number: Column | str) -> Column:
    return (F.col(number) if isinstance(number, str) else number).cast("decimal(25,0)")


def mine_phrases(documents: DataFrame, text_column: str = "text", lang_column: str = "lang", min_count: int = 30,
                 cover_percent: int = 80, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of 2 to 4 words of each language, by how much more often they occur than their parts.

    A phrase lies within a piece of text, without punctuation or line ends
    between its words; A-Z count as lower case. Cut in two, a phrase found ``a``
    times has parts found ``l`` and ``r`` times; its score is that of the worst
    cut, 2,000,000 a / (l + r) rounded down. A phrase that a longer one holds in
    ``cover_percent`` of its occurrences or more is left out for the longer one.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of
    the language) and ``score``. Ties go to the phrase found more often, then
    to the first in byte order.

    Texts become numbers chunk by chunk, each with a dictionary of its own, so no
    task needs the whole vocabulary. A null language is ``und``; null and empty
    texts have no words; repeated rows count each; an empty table gives no rows.
    """
    coded = stored(code_words(documents, lang_column, text_column), "coded-words")
    entries = coded.where("piece is null").drop("piece", "codes")
    by_word = stored(count_words(entries, min_count), "word-counts")
    sizes = by_word.groupBy("lang").agg(F.sum("n").alias("n"))
    total = by_word.agg(F.sum("n")).first()[0] or 0
    shards = min(2**QUOTIENT_BITS, 2 ** max(0, (total // GRAMS_PER_SHARD).bit_length()))
    words = stored(number_rows(by_word.where(F.col("n") >= min_count).withColumn("all", F.lit(0)), "all", ["lang", "word"], "id")
                   .select("lang", "word", "n", "places", (F.col("id") + 1).alias("id")), "frequent-words")
    pieces = stored(number_words(coded, words), "numbered-words")

    pairs = stored(count_grams(pieces, (2,), shards, min_count), "word-pairs")
    longer = stored(count_grams(pieces, (3, 4), shards, min_count, _pair_table(pairs, shards)), "longer-phrases")
    grams = pairs.unionByName(longer).where("ids is not null").select("ids", "n")
    counts = grams.unionByName(words.select(F.array("id").alias("ids"), "n"))

    cuts = F.transform(F.sequence(F.lit(1), F.size("ids") - 1), lambda k: F.struct(
        k.alias("k"), F.slice("ids", F.lit(1), k).alias("left"), F.slice("ids", k + 1, F.size("ids") - k).alias("right")))
    parts = grams.select("ids", F.col("n").alias("a"), F.inline(cuts))
    parts = parts.join(counts.select(F.col("ids").alias("left"), F.col("n").alias("l")), "left")
    parts = parts.join(counts.select(F.col("ids").alias("right"), F.col("n").alias("r")), "right")
    score = F.call_function("div", _exact("a") * 2_000_000, _exact("l") + _exact("r"))
    worst = parts.groupBy("ids").agg(F.max("a").alias("a"), F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.size("ids") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("ids") - size + 1), lambda start: F.slice("ids", start, size))))
    covers = grams.where("size(ids) > 2").select(F.explode(inner).alias("ids"), "n").groupBy("ids").agg(F.max("n").alias("longer"))
    left = worst.join(covers, "ids", "left").where(F.col("longer").isNull() | (_exact("longer") * 100 < _exact("a") * cover_percent))

    named = left.join(words.select(F.col("id").alias("first"), "lang"), F.col("ids")[0] == F.col("first"))
    best = [F.col("cut.score").desc(), F.col("a").desc()]
    near = stored(named.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*best))).where(F.col("place") <= top)
                  .select("lang", "ids", "a", "cut"), "best-phrases")
    spelled = (near.select("ids", F.posexplode("ids").alias("at", "id")).join(words.select("id", "word"), "id").groupBy("ids")
               .agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("words")))
    phrase = F.array_join(F.transform("words", lambda w: w["word"].cast("string")), " ")
    named = near.join(spelled, "ids").withColumn("phrase", phrase)
    ranked = named.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best, "phrase"))).where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r",
                                             "n", "cut.score")
