"""Each operator over its whole stored table, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kasztel.llm import (
    divergence, jaccard, language_filters, license_scan, main_text, mixing, nearest_vectors, packing, repeated_passages,
    rule_ensemble, token_counts, tokenizer_alignment, whitening,
)
from kasztel.sources.tables import read_table


def fold(folds: int) -> Column:
    """Fold of a document, from the CRC-32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _tokenizer_file(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def extracted_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every web page."""
    return main_text.with_main_text(read_table(spark, data_dir, "pages"))


def repeats_measured(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps without strings that occur more than once."""
    return repeated_passages.with_repeats_measured(read_table(spark, data_dir, "documents"))


def scored_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt without fold 0 of 5."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    found = rule_ensemble.with_quality(docs, labels, learn=fold(5) != 0)
    return found.select("doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def identified_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt without fold 2 of 4."""
    docs = read_table(spark, data_dir, "documents")
    found = language_filters.with_language(docs, learn=fold(4) != 2)
    return found.select("doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequences and places of every document, near copies apart."""
    docs = read_table(spark, data_dir, "documents")
    return packing.packed(docs, jaccard.with_near_duplicates(docs))


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    found = mixing.with_copies(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies of every document."""
    return jaccard.with_near_duplicates(read_table(spark, data_dir, "documents"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_vectors.nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def judged_by_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base counts and the divergence verdict of every document."""
    return divergence.with_divergence_rules(read_table(spark, data_dir, "documents"))


def counted_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document; ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    return token_counts.with_token_counts(read_table(spark, data_dir, "documents"), _tokenizer_file("byte_bpe_50k.json", tokenizer_dir))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first eight whitened components of every embedding."""
    return whitening.with_whitened(read_table(spark, data_dir, "embeddings"))


def aligned_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer correspond in every document;
    ``tokenizer_dir`` defaults to TOKENIZER_DIR."""
    files = _tokenizer_file("byte_bpe_50k.json", tokenizer_dir), _tokenizer_file("piece_bpe_32k.model", tokenizer_dir)
    return tokenizer_alignment.with_alignment(read_table(spark, data_dir, "documents"), *files)


def scanned_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names."""
    return license_scan.with_licences(read_table(spark, data_dir, "documents"))
