"""Prepare a text corpus for training: filter, deduplicate, decontaminate, pseudonymise and segment it.

Each stage takes the documents that the one before kept, as a table in shared
storage, so a lost executor repeats the work of one stage at most.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from leaguelens.llm import decontamination, minhash_dedup, piece_sampling, pseudonyms, quality
from leaguelens.llm.queries import pseudonym_key, tokenizer_file
from leaguelens.llm.storage import materialize, read_table


def keep_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on the folder's labels, does not reject."""
    return quality.drop_low_quality(docs, read_table(spark, folder, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return minhash_dedup.drop_near_duplicates(docs, shingle_words=5, percent=80)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without an item of the folder's benchmark."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, personal data replaced by pseudonyms."""
    return pseudonyms.replace_personal_data(docs, pseudonym_key(spark))


def segment(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sampled subword pieces of every document."""
    return piece_sampling.sample_segmentations(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_quality),
    ("near_duplicates", keep_distinct),
    ("contamination", keep_uncontaminated),
    ("personal_data", hide_personal_data),
    ("segmentation", segment),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents, each written before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name)
    return docs
