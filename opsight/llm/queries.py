"""The corpus operators over a folder of tables, as functions of ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsight.llm.blocks import written
from opsight.llm.decontamination import leaks
from opsight.llm.embedding_dedup import near_duplicates
from opsight.llm.hard_negatives import hard_negatives
from opsight.llm.jaccard_join import similar_documents
from opsight.llm.language_model import score_texts
from opsight.llm.lexical_search import search
from opsight.llm.line_dedup import remove_repeated_lines
from opsight.llm.packing import pack, token_pieces
from opsight.llm.quality import scored
from opsight.llm.quality_rules import judge
from opsight.llm.secrets import find_secrets
from opsight.llm.substring_dedup import remove_repeats
from opsight.llm.token_counts import count_tokens

TOKEN_LIMIT = 2048


def tokenizer_file(name: str) -> str:
    """A tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeat earlier passages and a digest of those that stay."""
    return remove_repeats(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def jaccard_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose five-word shingles have a Jaccard similarity of 0.8 or more."""
    return similar_documents(documents(spark, tables_dir))


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that resemble an earlier line of the corpus."""
    return remove_repeated_lines(documents(spark, tables_dir))


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document piece in sequences of 1024 tokens, with a checksum of its ids."""
    return pack_tokens(documents(spark, tables_dir))


def pack_tokens(docs: DataFrame) -> DataFrame:
    """Places in sequences of 1024 tokens for all pieces of ``docs``."""
    pieces = token_pieces(docs, tokenizer_file("byte_bpe_50k.json"))
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(written(digests, "pieces"), ["doc_id", "piece"])


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact token counts of whole texts, and which texts exceed 2048 tokens."""
    counts = count_tokens(documents(spark, tables_dir), tokenizer_file("word_bpe_49k.json"))
    return counts.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def quality_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that the quality classifier keeps, with their scores."""
    return scored(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/labels.parquet")).where("keep")


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold benchmark items, also with other numbers, names or units."""
    return leaks(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def embedding_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings with a cosine of 0.95 or more to others, grouped."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every text, with a digest of the spans that patterns alone give."""
    found = find_secrets(documents(spark, tables_dir))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans", "n_live"
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log10 probability of every text under a model learned from nine tenths of them."""
    return score_texts(documents(spark, tables_dir))


def hard_negative_mining(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth embedding and its five best positives.

    Every seventh embedding takes the next label, so that near ones differ in their labels.
    """
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)


def lexical_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search(documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's statistics, and whether fixed limits and its site's other texts let it stay."""
    return judge(documents(spark, tables_dir))
