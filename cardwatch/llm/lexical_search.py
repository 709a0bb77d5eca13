"""Ranked search of whole documents by the terms that they share with a set of queries."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cardwatch.llm.common import map_arrow, slices, stored, text_parts

# Digits, letters and all that is not ASCII make terms; A-Z count as lower case.
TO_TERMS = bytes(c if chr(c).isalnum() or c >= 128 else ord(" ") for c in bytes(range(256)).lower())
# Queries answered in one scan of the documents.
QUERIES_AT_ONCE = 10_000
# Entries of a block's index, about, and documents looked at together.
POSTINGS_AT_ONCE = 5_000_000
DOCUMENTS_AT_ONCE = 4096
# A list with at most this share of a block's documents is short.
SHORT_SHARE = 1 / 16


def terms_of(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in order, a long text in parts."""
    return (part.split() for part in text_parts(text.translate(TO_TERMS)))


class BlockIndex:
    """Documents of a block by term, with what each term adds to a document's score."""

    def __init__(self, terms: np.ndarray, documents: np.ndarray, gains: np.ndarray, size: int):
        order = np.lexsort((documents, terms))
        self.documents, self.gains, self.size = documents[order], gains[order], size
        found, starts = np.unique(terms[order], return_index=True)
        self.places = dict(zip(found.tolist(), zip(starts.tolist(), np.append(starts[1:], len(order)).tolist())))

    def search(self, terms: list[int], k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents above 0 and their scores; equal scores go to the smaller number.

        Short lists are summed term at a time. Their sums then stand as one more
        list beside the long ones, each with its largest gain as a bound, and all
        are read document by document, a stretch of documents at once. Lists whose
        bounds together cannot beat the k-th best score so far are only looked up
        for documents found elsewhere.
        """
        lists = [(self.documents[a:b], self.gains[a:b]) for a, b in (self.places[t] for t in terms if t in self.places)]
        short = [x for x in lists if len(x[0]) <= self.size * SHORT_SHARE]
        lists = [x for x in lists if len(x[0]) > self.size * SHORT_SHARE]
        if short:
            documents, at = np.unique(np.concatenate([d for d, _ in short]), return_inverse=True)
            sums = np.zeros(len(documents), np.int64)
            np.add.at(sums, at, np.concatenate([g for _, g in short]))
            lists.append((documents, sums))
        lists.sort(key=lambda x: x[1].max())
        bounds = np.cumsum([0, *(g.max() for _, g in lists)])
        best, scores, least = np.empty(0, np.int64), np.empty(0, np.int64), 0
        for start in range(0, self.size, DOCUMENTS_AT_ONCE):
            needed = int(np.searchsorted(bounds, least, side="right")) - 1
            if needed == len(lists):
                break
            sums = np.zeros(DOCUMENTS_AT_ONCE, np.int64)
            for documents, gains in lists[needed:]:
                a, b = np.searchsorted(documents, (start, start + DOCUMENTS_AT_ONCE))
                sums[documents[a:b] - start] += gains[a:b]
            found = np.flatnonzero(sums)
            for i in range(needed - 1, -1, -1):
                found = found[sums[found] + bounds[i + 1] > least]
                documents, gains = lists[i]
                at = np.minimum(np.searchsorted(documents, found + start), len(documents) - 1)
                sums[found] += np.where(documents[at] == found + start, gains[at], 0)
            found = found[sums[found] > least]
            if len(found):
                best, scores = np.append(best, found + start), np.append(scores, sums[found])
                order = np.lexsort((best, -scores))[:k]
                best, scores = best[order], scores[order]
                least = int(scores[-1]) if len(scores) == k else 0
        return best, scores


def postings(documents: DataFrame, terms: dict[bytes, int], id_column: str, text_column: str) -> DataFrame:
    """(id, n, terms, times): each document's number of terms, and those of ``terms`` in it with their occurrences."""
    shared = documents.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shared.value.get
        for batch in slices(batches):
            sizes, found, times = [], [], []
            for text in batch["text"].to_pylist():
                counted: Counter[int | None] = Counter()
                for part in terms_of(text or b""):
                    counted.update(map(number, part))
                sizes.append(counted.total())
                counted.pop(None, None)
                found.append(list(counted))
                times.append(list(counted.values()))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())),
                                              pa.array(times, pa.list_(pa.int64()))], names=["id", "n", "terms", "times"])

    id_type = documents.schema[id_column].dataType.simpleString()
    return documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("binary").alias("text")).transform(
        map_arrow, run, f"id {id_type}, n long, terms array<int>, times array<long>")


def search_block(documents: DataFrame, queries: list[tuple], k: int, id_column: str, text_column: str) -> DataFrame:
    """(query, id, score): the best documents of each part of the table for each of ``queries``, (id, text) pairs."""
    terms: dict[bytes, int] = {}
    wanted = [sorted({terms.setdefault(t, len(terms)) for part in terms_of(text or b"") for t in part}) for _, text in queries]
    found = stored(postings(documents, terms, id_column, text_column).where("n > 0"), "postings")
    total, length = found.agg(F.count("*"), F.sum("n")).first()
    frequency = {r["term"]: r["count"] for r in found.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator()}
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * frequency.get(t, 0) + 1))) for t in range(len(terms))], np.int64)
    shared = documents.sparkSession.sparkContext.broadcast((wanted, weights))

    def answer(parts: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weights = shared.value
        table = pa.Table.from_batches(parts)
        table = table.take(pc.sort_indices(table["id"])).combine_chunks()
        per_document = pc.list_value_length(table["terms"]).to_numpy()
        of = np.repeat(np.arange(len(table)), per_document)
        term, times = (pc.list_flatten(table[c]).to_numpy() for c in ("terms", "times"))
        size = 10 + 90 * table["n"].to_numpy() * total // length
        index = BlockIndex(term, of, weights[term] * (1_000_000_000 * times // (1000 * times + 8 * size[of])), len(table))
        for query, its_terms in enumerate(wanted):
            best, scores = index.search(its_terms, k)
            if len(best):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(best), query, np.int32)), table["id"].take(pa.array(best)).combine_chunks(),
                                                  pa.array(scores)], names=["query", "id", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            parts.append(batch)
            held += len(batch["terms"].flatten())
            if held >= POSTINGS_AT_ONCE:
                yield from answer(parts)
                parts, held = [], 0
        if parts:
            yield from answer(parts)

    return found.transform(map_arrow, run, f"query int, id {found.schema['id'].dataType.simpleString()}, score long")


def search(documents: DataFrame, queries: DataFrame, id_column: str = "doc_id", text_column: str = "text",
           query_column: str = "item_id", query_text_column: str = "text", k: int = 10) -> DataFrame:
    """The ``k`` best documents for each query by the terms that both have, rare terms counting most.

    A term adds w (10^9 tf) div (1000 tf + 8 m) to a document's score, where tf
    is its number of occurrences there, w falls with the share of documents that
    have it, and m grows with the document's length from 10, being 100 at mean
    length. All but the logarithm in w is whole-number arithmetic.

    Returns the query's id, ``rank`` from 1, the document's id and ``score``.
    Only scores above 0 count; ties go to the smaller document id, null last.
    Null texts have no terms. Rows that repeat are documents or queries of their own.
    Without documents or queries there are no rows.

    Every part of the table is indexed in memory for the queries' terms alone and
    answers with its ``k`` best, so what is ranked at the end does not depend on
    how many documents a term has. Queries are read in blocks of a fixed number.
    """
    spark = documents.sparkSession
    rows = queries.select(F.col(query_column).alias("id"), F.col(query_text_column).cast("binary").alias("text"))
    kind = queries.schema[query_column].dataType.simpleString()
    answers = [spark.createDataFrame([], f"query int, id {documents.schema[id_column].dataType.simpleString()}, score long, of {kind}")]
    for block in batched(rows.toLocalIterator(), QUERIES_AT_ONCE):
        names = spark.createDataFrame([(i, q["id"]) for i, q in enumerate(block)], f"query int, of {kind}")
        found = search_block(documents, [(q["id"], bytes(q["text"] or b"")) for q in block], k, id_column, text_column)
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id")))
        answers.append(found.withColumn("rank", rank).where(F.col("rank") <= k).join(F.broadcast(names), "query"))
    answers[0] = answers[0].withColumn("rank", F.lit(0))
    return reduce(DataFrame.unionByName, answers).select(F.col("of").alias(query_column), "rank", F.col("id").alias(id_column), "score")
