"""Removal of benchmark passages from training texts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.common import stored

# ASCII but for digits and letters; everything else is part of a word.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
GAP_CHARACTERS = "".join(chr(c) for c in range(128) if not chr(c).isalnum())
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Benchmark windows that are broadcast at once; a larger benchmark is searched for in several scans.
WINDOWS_AT_ONCE = 200_000


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case; none for null."""
    lowered = F.when(text.rlike(r"[^\x00-\x7F]"), F.translate(text, UPPER, LOWER)).otherwise(F.lower(text))
    bare = F.btrim(lowered, F.lit(GAP_CHARACTERS))
    return F.coalesce(F.when(bare != "", F.split(bare, f"{GAP}+")), F.array().cast("array<string>"))


def word_hashes(words: Column) -> Column:
    return F.transform(words, lambda word: F.xxhash64(word))


def windows_of(hashes: Column, length: int) -> Column:
    """A 64-bit hash of every run of ``length`` consecutive words, given the words' hashes.

    It equals the hash of the run as a list. Elements are read one by one, as a slice would copy the whole text.
    """
    starts = F.when(F.size(hashes) >= length, F.sequence(F.lit(0), F.size(hashes) - length))
    return F.coalesce(F.transform(starts, lambda start: F.xxhash64(*(hashes[start + i] for i in range(length)))), F.array().cast("array<bigint>"))


def benchmark_windows(benchmark: DataFrame, item_column: str, text_column: str, window_words: int) -> DataFrame:
    """(hash, window, items): each distinct run of ``window_words`` words with the items that hold it, as texts.

    An item of fewer words is one run. One more row, the empty run, belongs to
    no item; every text holds it once.
    """
    items = benchmark.select(F.col(item_column).cast("string").alias("item"), words_of(F.col(text_column)).alias("words")).where("size(words) > 0")
    length = F.least(F.size("words"), F.lit(window_words))
    runs = F.transform(F.sequence(F.lit(1), F.size("words") - length + 1), lambda start: F.slice("words", start, length))
    found = items.select("item", F.explode(runs).alias("window")).groupBy("window").agg(F.collect_set("item").alias("items"))
    empty = F.array().cast("array<string>")
    return found.unionByName(benchmark.sparkSession.range(1).select(empty.alias("window"), empty.alias("items"))).select(
        F.xxhash64(word_hashes(F.col("window"))).alias("hash"), "window", "items")


def find_passages(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text_column: str = "text", window_words: int = 10) -> DataFrame:
    """Which words of each document lie in a passage of the benchmark.

    A passage is a run of ``window_words`` consecutive words of an item, or all
    words of a shorter item. Returns a row for each distinct id and text:
    ``id``, ``text_key`` (a hash of the text), ``copies`` (input rows that have
    both), ``n_words``, ``hit_words`` (sorted positions from 1) and ``items``
    (ids of the items as texts, sorted).

    The benchmark's windows are broadcast as a hash table, as many at once as
    have a bounded size, and every window of every text is looked up in it; equal
    hashes count only when the words are equal.

    Null and empty texts have no words. An item without words is in no
    document, one without an id is searched for but not listed. Items that
    repeat change nothing. An empty table of documents gives no rows.
    """
    windows = stored(benchmark_windows(benchmark, item_column, item_text_column, window_words), "benchmark-windows")
    sizes = {r["length"]: r["count"] for r in windows.groupBy(F.size("window").alias("length")).count().collect()}
    blocks = -(-sum(sizes.values()) // WINDOWS_AT_ONCE)
    lengths = sorted(sizes)
    split = documents.select(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_key"), words_of(F.col(text_column)).alias("words"))
    hashed = split.withColumn("words_hashed", word_hashes(F.col("words")))
    empty = F.array(F.xxhash64(F.array().cast("array<bigint>")))
    hashes = F.concat(*(windows_of(F.col("words_hashed"), n) if n else empty for n in lengths))
    # As a column of its own the hashes are exploded in compiled code, which does not copy a text's words for every window.
    # The outer form keeps the optimizer from testing for empty lists, which would split a text anew for every window.
    scanned = hashed.select("*", hashes.alias("hashes")).select("id", "text_key", "words", F.posexplode_outer("hashes").alias("place", "hash"))

    # The hashes of one length follow those of the next smaller one.
    start, before, same = F.lit(0), F.lit(0), F.lit(True)
    for n in lengths:
        first = F.col("place") - before
        start = F.when(F.size("window") == n, first + 1).otherwise(start)
        if n:
            same = F.when(F.size("window") == n, F.array(*(F.col("words")[first + i] for i in range(n))) == F.col("window")).otherwise(same)
        before = before + (F.greatest(F.size("words") - n + 1, F.lit(0)) if n else 1)
    found = reduce(DataFrame.unionByName, (
        scanned.join(F.broadcast(windows.where(F.pmod("hash", F.lit(blocks)) == block)), "hash")
        .where(same)
        .select("id", "text_key", F.size("words").alias("n_words"), start.alias("start"), F.size("window").alias("length"), "items")
        for block in range(blocks)))
    passages = F.collect_set(F.when(F.col("length") > 0, F.struct("start", "length")))
    covered = F.flatten(F.transform(passages, lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1)))
    return found.groupBy("id", "text_key").agg(
        F.count(F.when(F.col("length") == 0, 1)).alias("copies"), F.max("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(covered)).alias("hit_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))


def contamination(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", **options) -> DataFrame:
    """One row per document: its id, ``n_words``, ``hit_words`` and ``items`` as ``find_passages`` has them.

    Rows that repeat an id and text are returned as often.
    """
    found = find_passages(documents, benchmark, id_column, **options)
    return found.select(F.col("id").alias(id_column), "n_words", "hit_words", "items", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("_copy")).drop("_copy")


def remove_passages(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    whole_documents: bool = False, **options) -> DataFrame:
    """The documents without benchmark passages, or without the documents that hold one.

    All columns stay. A passage goes with the white space and punctuation
    before each of its words; the rest of the text is unchanged. Null texts stay null.
    """
    leaks = find_passages(documents, benchmark, id_column, text_column, **options).where("size(hit_words) > 0")
    leaks = leaks.select(F.struct("id", "text_key").alias("_key"), F.col("hit_words").alias("_hit"))
    whole = documents.select(F.struct("*").alias("_row"), F.struct(F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_key")).alias("_key"))
    if whole_documents:
        return whole.join(leaks, whole["_key"].eqNullSafe(leaks["_key"]), "left_anti").select("_row.*")
    text = F.col("_row").getField(text_column)
    pieces = F.regexp_extract_all(text, F.lit(rf"{GAP}*+(?:{WORD}++|\z)"), F.lit(0))
    kept = F.array_except(F.sequence(F.lit(1), F.size(pieces)), F.col("_hit"))
    shorter = F.array_join(F.transform(kept, lambda at: F.element_at(pieces, at)), "")
    columns = {c: F.col("_row").getField(c) for c in documents.columns}
    columns[text_column] = F.when(F.col("_hit").isNull(), text).otherwise(shorter)
    return whole.join(leaks, whole["_key"].eqNullSafe(leaks["_key"]), "left").select(*(value.alias(name) for name, value in columns.items()))
