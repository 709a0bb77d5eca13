"""Language identification: known words first, then ever shorter character n-grams."""

from __future__ import annotations

import re
import struct
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.llm.common import COUNTED_AT_ONCE, Memory, map_arrow, slices, stored

WORD = re.compile(r"[^\W\d_]+")
# A row of a model's scores and the weight that it has in a text.
PART = np.dtype([("row", "<i4"), ("weight", "<f4")])
UNDETERMINED = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Log frequencies by language.

    ``words`` and ``grams`` map a word or n-gram to its row in ``scores``, one
    column per language in the order of ``languages``. The last row is all zeros
    and stands for words of which not one character is known.
    """

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    scores: np.ndarray
    longest: int

    def rows_of(self, word: str) -> list[int]:
        """The row of a known word, or those of the longest known n-grams that cover an unseen one."""
        row = self.words.get(word)
        if row is not None:
            return [row]
        padded = f"^{word}$"
        for n in range(min(self.longest, len(padded)), 0, -1):
            rows = [r for i in range(len(padded) - n + 1) if (r := self.grams.get(padded[i:i + n])) is not None]
            if rows:
                return rows
        return [-1]

    def parts_of(self, token: str) -> bytes:
        """PART records of all words in a run of non-space characters; the rows of a word share a weight of 1.

        No word goes over white space, so a text's records are those of its tokens.
        """
        found = [self.rows_of(word) for word in WORD.findall(token.lower())]
        return b"".join(struct.pack("<if", row, 1 / len(rows)) for rows in found for row in rows)


def _log_shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    return np.log((counts + 0.1) / (totals + 1.0)).astype(np.float32)


def learn_languages(documents: DataFrame, text_column: str = "text", lang_column: str = "lang", id_column: str = "doc_id",
                    documents_per_language: int = 4000, entries: int = 40_000, longest: int = 5) -> LanguageModel:
    """Learn word and n-gram frequencies from labelled texts.

    Fitted on a sample of about ``documents_per_language`` texts a language,
    chosen by a hash of the id; rows without a language or text are left out.
    The model keeps ``entries`` words and as many n-grams of each length up to
    ``longest``, so its size has a fixed bound. Half of the places are shared out
    evenly to the most frequent ones of each language, so that a language with
    few texts keeps its common words; the most frequent ones overall get the rest.
    """
    labelled = documents.select(F.col(id_column).alias("id"), F.col(lang_column).alias("lang"), F.col(text_column).alias("text")
                                ).where("lang is not null and text is not null")
    shares = {r["lang"]: documents_per_language / r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(shares)
    if not languages:
        return LanguageModel([], {}, {}, np.zeros((1, 0), np.float32), longest)
    draw = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) / 1_000_000
    limit = F.create_map(*(F.lit(x) for pair in shares.items() for x in pair))[F.col("lang")]

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found: Counter[tuple[str, str]] = Counter()
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                found.update((lang, w) for w in WORD.findall(text.lower()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([k[0] for k in found], pa.string()), pa.array([k[1] for k in found], pa.string()),
                 pa.array(found.values(), pa.int64())], names=["lang", "word", "n"])

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[tuple[str, int, str]] = Counter()  # language, length of the n-gram or 0 for a word, text

        def counted() -> pa.RecordBatch:
            lang, size, key = zip(*found) if found else ((), (), ())
            return pa.RecordBatch.from_arrays([pa.array(lang, pa.string()), pa.array(size, pa.int32()), pa.array(key, pa.string()),
                                               pa.array(found.values(), pa.int64())], names=["lang", "size", "key", "n"])

        for batch in slices(batches):
            for lang, word, n in zip(*(batch[c].to_pylist() for c in ("lang", "word", "n"))):
                found[lang, 0, word] += n
                padded = f"^{word}$"
                for size in range(1, longest + 1):
                    for start in range(len(padded) - size + 1):
                        found[lang, size, padded[start:start + size]] += n
            if len(found) > COUNTED_AT_ONCE:
                yield counted()
                found.clear()
        yield counted()

    words = (labelled.where(draw < limit).select("lang", "text").transform(map_arrow, count_words, "lang string, word string, n long")
             .groupBy("lang", "word").agg(F.sum("n").alias("n")))
    keys = words.transform(map_arrow, count_keys, "lang string, size int, key string, n long")
    by_key = keys.groupBy("size", "key").pivot("lang", languages).agg(F.sum("n")).na.fill(0, languages)
    by_key = stored(by_key.select("size", "key", F.array(*(F.col(f"`{x}`") for x in languages)).alias("counts")), "language-counts")
    place = F.row_number().over(Window.partitionBy("size", "at").orderBy(F.desc("n"), "key"))
    shared_out = (by_key.select("size", "key", F.posexplode("counts").alias("at", "n")).where("n > 0").withColumn("place", place)
                  .where(F.col("place") <= max(1, entries // (2 * len(languages)))).select("size", "key").distinct())
    by_key = stored(by_key.join(shared_out.withColumn("own", F.lit(True)), ["size", "key"], "left"), "language-keys")
    sums = [F.sum(F.col("counts")[i]) for i in range(len(languages))]
    all_totals = {r[0]: np.array(r[1:], float) for r in by_key.groupBy("size").agg(*sums).collect()}
    tables: list[dict[str, int]] = [{}, {}]
    scores = []
    for size in range(longest + 1):
        ours = by_key.where(F.col("size") == size)
        totals = all_totals.get(size, np.zeros(len(languages)))
        weight = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
        top = ours.orderBy(F.col("own").isNull(), weight.desc(), "key").limit(entries).select("key", "counts").toArrow()
        counts = np.asarray(top["counts"].combine_chunks().flatten(), dtype=float).reshape(-1, len(languages))
        start = sum(map(len, scores))
        tables[size > 0].update(zip(top["key"].to_pylist(), range(start, start + len(top))))
        scores.append(_log_shares(counts, totals))
    unknown = np.zeros((1, len(languages)), np.float32)
    return LanguageModel(languages, *tables, np.concatenate([*scores, unknown]), longest)


def identify_language(documents: DataFrame, model: LanguageModel, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Predict the language of every whole text from the text alone.

    Returns one row per input row: the id, ``lang_pred`` and ``score``, the
    language's probability (0 to 1) given all words of the text. Null texts,
    texts without a letter, and all texts under a model that learned no
    language, get ``und`` with score 0; equal scores go to the first language
    in alphabetical order. An empty table gives no rows, other columns are not read.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        known = Memory(model.parts_of)
        for batch in slices(batches):
            langs, scores = [], []
            for text in batch["text"].to_pylist():
                parts = np.frombuffer(b"".join(map(known.__getitem__, (text or "").split())), PART)
                if not len(parts) or not model.languages:
                    langs.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                total = parts["weight"] @ model.scores[parts["row"]]
                odds = np.exp((total - total.max()).astype(float))
                best = int(odds.argmax())
                langs.append(model.languages[best])
                scores.append(float(odds[best] / odds.sum()))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             names=["id", "lang_pred", "score"])

    id_type = documents.schema[id_column].dataType.simpleString()
    return (documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .transform(map_arrow, run, f"id {id_type}, lang_pred string, score double").withColumnRenamed("id", id_column))
