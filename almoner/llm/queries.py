"""One runnable job per corpus operator; each reads its tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm import chat_perspectives, collocations, context_mixing, decontaminate, jaccard_join, language_id, license_scan
from almoner.llm import line_dedup, packing, substring_dedup, suffix_dedup, top_inner_product, whitening


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def near_duplicate_components(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents that share most of their word shingles."""
    return jaccard_join.jaccard_components(_table(spark, location, "documents"))


def benchmark_contamination(spark: SparkSession, location: str) -> DataFrame:
    """How much of each document repeats benchmark items."""
    return decontaminate.contamination(_table(spark, location, "documents"), _table(spark, location, "benchmark"))


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """The predicted language of each document."""
    return language_id.predicted_languages(_table(spark, location, "documents"))


def document_licences(spark: SparkSession, location: str) -> DataFrame:
    """The licence notices in each document."""
    return license_scan.scan_licences(_table(spark, location, "documents"))


def repeated_line_removal(spark: SparkSession, location: str) -> DataFrame:
    """Each document without the lines that an earlier one repeats."""
    return line_dedup.drop_repeated_lines(_table(spark, location, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Where each piece of each tokenised document lies in the training sequences."""
    return packing.pack(_table(spark, location, "documents"), tokenizer_file())


def repeated_passage_removal(spark: SparkSession, location: str) -> DataFrame:
    """Each document without the passages that an earlier one holds."""
    return substring_dedup.drop_repeated_chunks(_table(spark, location, "documents"))


def repeated_string_removal(spark: SparkSession, location: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    cut = suffix_dedup.drop_repeated_strings(_table(spark, location, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others."""
    vectors = _table(spark, location, "embeddings")
    return top_inner_product.top_inner_products(vectors, vectors.where("vec_id % 20 = 0"))


def chat_training_turns(spark: SparkSession, location: str) -> DataFrame:
    """Every conversation as each of its participants would speak it."""
    return chat_perspectives.rotate_perspectives(_table(spark, location, "conversations"))


def whitened_embeddings(spark: SparkSession, location: str) -> DataFrame:
    """The leading uncorrelated components of every embedding."""
    return whitening.whitened_components(_table(spark, location, "embeddings"))


def phrase_collocations(spark: SparkSession, location: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(_table(spark, location, "documents"))


def document_likelihoods(spark: SparkSession, location: str) -> DataFrame:
    """How probable each document is to a language model that one document in seven is kept from."""
    return context_mixing.score_documents(_table(spark, location, "documents"), "crc32(cast(doc_id as string)) % 7 = 2")
