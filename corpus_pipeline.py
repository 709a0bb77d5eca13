"""Turns a document table into packed training sequences, in stages that can be run again one by one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.common import id_bucket, stored, tokenizer_file
from cardwatch.llm.language_id import UNDETERMINED, identify_language, learn_languages
from cardwatch.llm.line_dedup import remove_boilerplate
from cardwatch.llm.packing import pack_documents
from cardwatch.llm.quality_rules import BASE, STANDARD, passes, rule_ledger
from cardwatch.llm.simhash_dedup import near_duplicate_texts
from cardwatch.sources.tables import read_table

# A text whose best language is less likely than this is of no known language.
MIN_LANGUAGE_SCORE = 0.5


def numbered(docs: DataFrame) -> DataFrame:
    """Add ``_row``, a number that no other row of a stored table has: that of its file, then its place there.

    It stays the same each time the table is read, whatever the ids are.
    """
    files = sorted(r[0] for r in docs.select("_metadata.file_path").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(enumerate(files)), "_number long, _file string")
    placed = docs.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_place"))
    return placed.join(F.broadcast(numbers), "_file").select(*docs.columns, (F.shiftleft("_number", 40) + F.col("_place")).alias("_row"))


def only(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """The numbered ``rows`` whose number is in ``kept``, without their numbers."""
    return rows.join(kept.select("_row"), "_row", "left_semi").drop("_row")


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents of a known language; those without letters or with an unclear language go."""
    model = learn_languages(docs.where(id_bucket("doc_id", 5) != 0))
    rows = numbered(docs)
    found = identify_language(rows, model, id_column="_row")
    return only(rows, found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= MIN_LANGUAGE_SCORE)))


def good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the base and the standard quality policy."""
    rows = numbered(docs)
    return only(rows, rule_ledger(rows, id_column="_row").where(passes(BASE) & passes(STANDARD)))


def by_id() -> Column:
    """Puts numbered rows in the order of their ids, null last, and tells equal ids apart."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row")


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that recur on many sources; documents with nothing left go."""
    shorter = remove_boilerplate(numbered(docs).withColumn("_key", by_id()), id_column="_key").where("n_removed = 0 or text rlike '[^\\\\s]'")
    return shorter.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("n_chars"))).select(docs.columns)


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    rows = numbered(docs)
    groups = near_duplicate_texts(rows, id_column="_row", shingle_words=3, max_distance=2).join(rows.select("_row", "doc_id"), "_row")
    return only(rows, groups.groupBy("component_id").agg(F.min(by_id()).alias("first")).select("first._row"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents that are left and pack them into sequences of 4,096 ids."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"), capacity=4096, end_id=1)


STAGES = [
    ("language ID", identified),
    ("quality rules", good),
    ("line dedup", without_boilerplate),
    ("SimHash near-dedup", distinct),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage is stored before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
