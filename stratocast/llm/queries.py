"""The operators applied to the tables of a folder.

Each function takes ``(spark, folder)``; the folder holds ``documents``,
``labels``, ``pages``, ``embeddings`` and ``benchmark`` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from . import (
    centroids,
    decontamination,
    divergence,
    html,
    licenses,
    mixing,
    quality,
    repeats,
    rules,
    simhash,
    token_files,
    toxicity,
    urls,
)
from .text import read


def tokenizer_file() -> str:
    """The tokenizer for token files, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document."""
    return quality.quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def rule_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measurements, failure bits and verdict of every document."""
    return rules.quality_rules(read(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return decontamination.find_passages(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix of sources takes from every document."""
    return mixing.mixed_sizes(read(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and component of every document."""
    return simhash.near_duplicates(read(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule and verdict for every page's URL."""
    return urls.filter_urls(read(spark, folder, "pages"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document is or names."""
    return licenses.scan_licenses(read(spark, folder, "documents"))


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document in its token files."""
    return token_files.token_index(read(spark, folder, "documents"), tokenizer_file())


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return html.extract(read(spark, folder, "pages"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with its distance and the clusters' spread."""
    return centroids.cluster(read(spark, folder, "embeddings"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of a language lie apart, and each one's own terms."""
    return divergence.divergence(read(spark, folder, "documents"))


def without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages takes from every document."""
    return repeats.remove_repeats(read(spark, folder, "documents"))
