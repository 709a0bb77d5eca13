"""The text operators applied to whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm import quality_rules
from cardwatch.llm.bpe import decode_ids, encode_texts
from cardwatch.llm.chat_format import format_chats, training_digests
from cardwatch.llm.common import id_bucket, tokenizer_file
from cardwatch.llm.decontamination import contamination
from cardwatch.llm.embedding_dedup import near_duplicate_vectors
from cardwatch.llm.language_id import identify_language, learn_languages
from cardwatch.llm.lexical_search import search
from cardwatch.llm.line_dedup import remove_boilerplate
from cardwatch.llm.lm_scoring import score_texts
from cardwatch.llm.packing import pack_documents
from cardwatch.llm.phrases import mine_phrases
from cardwatch.llm.sharding import shard_documents
from cardwatch.llm.simhash_dedup import near_duplicate_texts
from cardwatch.sources.tables import read_table


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors of one label with a cosine of 0.98 or more."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"), "vec_id", "embedding", "label", min_cosine=0.98)


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones; ``held_out`` marks the rest."""
    documents = read_table(spark, data_dir, "documents")
    held_out = id_bucket("doc_id", 5) == 0
    model = learn_languages(documents.where(~held_out))
    return identify_language(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures, failed rules and verdict of every document under the base and the standard policy."""
    ledger = quality_rules.rule_ledger(read_table(spark, data_dir, "documents"))
    passed_base, passed = (quality_rules.passes(p) for p in (quality_rules.BASE, quality_rules.STANDARD))
    return ledger.select("doc_id", *quality_rules.MEASURES, "failed", (~passed_base).alias("base_failed"),
                         (passed_base & passed).alias("kept"), F.lit(quality_rules.STANDARD.version).alias("policy"))


def formatted_chats(turns: DataFrame) -> DataFrame:
    """What each formatted conversation holds, read back from the formatted text and its loss mask."""
    return training_digests(format_chats(turns))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in training sequences of 4,096 subword ids."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), capacity=4096, end_id=1)


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that recur on many sources."""
    return remove_boilerplate(read_table(spark, data_dir, "documents"))


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 3-word SimHash fingerprints differ in two bits or fewer."""
    return near_duplicate_texts(read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    shards = shard_documents(read_table(spark, data_dir, "documents"), shards=16)
    return shards.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them; ``held_out`` marks the rest."""
    held_out = id_bucket("doc_id", 7) == 2
    scores = score_texts(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), training=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's byte-level ids and of the text decoded from them."""
    path = tokenizer_file("byte_bpe_50k.json")
    coded = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), path), path)
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most terms with each benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=10)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words most belong together."""
    return mine_phrases(read_table(spark, data_dir, "documents"), min_count=30, top=2000)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document lie in a passage of ten benchmark words, and a digest of the items they come from."""
    found = contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), window_words=10)
    n_hit, n_items = F.size("hit_words").cast("long"), F.size("items").cast("long")
    return found.select("doc_id", F.col("n_words").cast("long").alias("n_words"), n_hit.alias("n_hit"), n_items.alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))
