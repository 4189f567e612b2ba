"""The corpus operators applied to whole tables, each taking a session and a folder of tables."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.llm import (
    decontamination, embedding_dedup, minhash_dedup, passage_dedup, piece_sampling, pseudonyms, quality, resampling, token_store, toxicity,
)
from leaguelens.llm.storage import read_table
from leaguelens.session import new_work_dir

# Names the key for pseudonyms in a session's settings.  Spark hides settings with "secret" in their names.
PSEUDONYM_KEY = "spark.leaguelens.pseudonymSecret"
# Stands in on a cluster for a key that was not set.  Nobody can work it out, and it ends with the application.
_OWN_KEY = secrets.token_hex(32)


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> str:
    """The session's key for pseudonyms.

    Without one, pseudonyms on a cluster stay equal within this application but not
    beyond it; local sessions, which are for trials, share a key that is no secret.
    """
    local = spark.sparkContext.master.startswith("local")
    return spark.conf.get(PSEUDONYM_KEY, None) or ("trial-key" if local else _OWN_KEY)


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of vectors with equal labels and a cosine of 0.93 or more."""
    return embedding_dedup.near_duplicates(read_table(spark, folder, "embeddings"), threshold=0.93)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return minhash_dedup.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, percent=80)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item."""
    return decontamination.find_contamination(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with pseudonyms for personal data."""
    return pseudonyms.replace_personal_data(read_table(spark, folder, "documents"), pseudonym_key(spark))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled subword segmentation of every document."""
    return piece_sampling.sample_segmentations(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document."""
    return quality.score_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), threshold=0.3)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), threshold=0.5)


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to a new store and list what it holds."""
    path = new_work_dir(spark, "tokens")
    token_store.write_tokens(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"), path)
    return token_store.read_documents(spark, path)


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of all documents that resembles the benchmark most, drawn by the words they use."""
    return resampling.importance_ranks(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), percent=10, longest=1, min_words=20, buckets=10_000, seed=2024)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats in passages of 35 words, with a checksum of what is left."""
    found = passage_dedup.remove_repeated_passages(read_table(spark, folder, "documents"), words=35)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
