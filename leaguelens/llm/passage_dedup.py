"""Removes passages that repeat anywhere in a corpus, found with automata of recurring phrases.

A passage is a run of so many words that occurs twice.  Wherever it occurs, the same
short phrase inside it has the smallest hash, so only such phrases are counted over
the corpus.  Documents are dealt into shards of bounded size; for each shard an
Aho-Corasick automaton of the recurring phrases that its documents hold is compiled,
and streaming the documents through it locates every occurrence.  The runs of words
around them are confirmed by digests counted over the whole corpus.

To the automata a word is one of 64 letters, so phrases take little room, nodes have
few branches and positions are word positions.  Different phrases that are spelled
alike cost time, not correctness.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.llm.shingles import mix

# Characters of text in one shard, about.
SHARD_CHARACTERS = 8_000_000
SLICE_DOCUMENTS = 2_000
# Among ten million million different runs, two have the same digest once in a thousand corpora.
DIGEST_BYTES = 12
_STEP = 0x9E3779B97F4A7C15
_OTHER = np.uint64(0xD6E8FEB86659FD93)


class Words:
    """The words of some texts in a row, as texts and as hashes, and which text each is from."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
        words, size = split.flatten(), np.diff(np.asarray(split.offsets)).astype(np.int64)
        # A text without words is split into one empty word.
        real = pc.not_equal(words, "")
        owner = np.repeat(np.arange(len(size)), size)[np.asarray(real, bool)]
        self.texts = words.filter(real)
        self.size = np.bincount(owner, minlength=len(size))
        self.owner = owner
        coded = self.texts.dictionary_encode()
        known = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
        self.hashes = known[np.asarray(coded.indices)] if len(owner) else np.empty(0, np.uint64)

    def letters(self) -> np.ndarray:
        """One of 64 letters for each word, by its hash."""
        return (np.uint64(ord("0")) + (mix(self.hashes) >> np.uint64(58))).astype("<u4")

    def runs(self, length: int) -> np.ndarray:
        """For each position where ``length`` words fit, whether they are of one text."""
        return self.owner[: max(0, len(self.owner) - length + 1)] == self.owner[length - 1 :]

    def digests(self, at: np.ndarray, length: int) -> pa.Array:
        """``DIGEST_BYTES`` for each run of ``length`` words from the positions ``at`` on."""
        both = np.column_stack([mix(run_hashes(h, length)[at]) for h in (self.hashes, mix(self.hashes ^ _OTHER))])
        cut = np.ascontiguousarray(both.view(np.uint8).reshape(-1, 16)[:, :DIGEST_BYTES])
        ends = np.arange(0, DIGEST_BYTES * len(at) + 1, DIGEST_BYTES, dtype=np.int32)
        return pa.BinaryArray.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(cut)])


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` values, put together from runs of 1, 2, 4, ... values."""
    if len(hashes) < length:
        return np.empty(0, np.uint64)
    found, done, block, span, power = None, 0, hashes, 1, _STEP
    while True:
        if length & span:
            count = len(hashes) - done - span + 1
            found = block if found is None else found[:count] * np.uint64(power) + block[done : done + count]
            done += span
        if 2 * span > length:
            return found
        block = block[:-span] * np.uint64(power) + block[span:]
        power, span = power * power % (1 << 64), 2 * span


def _over_runs(values: np.ndarray, length: int, choose: Callable) -> np.ndarray:
    """The least or greatest of every ``length`` values in a row."""
    span = 1
    while 2 * span <= length:
        values, span = choose(values[:-span], values[span:]), 2 * span
    rest = length - span
    return choose(values[: len(values) - rest], values[rest:]) if rest else values


def least_phrases(words: Words, length: int, phrase: int) -> tuple[np.ndarray, np.ndarray]:
    """The rank of each phrase, and the least rank in each run of ``length`` words; 0 where no run fits."""
    ranks = mix(run_hashes(words.hashes, phrase)) | np.uint64(1)
    fits = words.runs(length)
    return ranks, np.where(fits, _over_runs(ranks, length - phrase + 1, np.minimum), np.uint64(0)) if len(fits) else np.empty(0, np.uint64)


def phrase_starts(words: Words, length: int, phrase: int) -> np.ndarray:
    """Where the phrases start that have the least rank in some run of ``length`` words."""
    ranks, least = least_phrases(words, length, phrase)
    if not least.any():
        return np.empty(0, np.int64)
    edge = np.zeros(length - phrase, np.uint64)
    return np.flatnonzero(ranks == _over_runs(np.concatenate([edge, least, edge]), length - phrase + 1, np.maximum))


def _phrases(length: int, phrase: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, SLICE_DOCUMENTS):
                part = batch.slice(at, SLICE_DOCUMENTS)
                words = Words(part.column("text"))
                starts = phrase_starts(words, length, phrase)
                letters = words.letters()[starts[:, None] + np.arange(phrase)]
                texts = np.ascontiguousarray(letters).view(f"<U{phrase}").reshape(-1).tolist()
                yield pa.RecordBatch.from_arrays([part.column("shard").take(pa.array(words.owner[starts])), pa.array(texts, pa.string())], names=["shard", "phrase"])

    return run


def _recurring(found: DataFrame, key: str) -> DataFrame:
    """``(shard, key)`` of the keys that occur more than once in all shards together.

    ``found`` has one row for each shard and key, so even the commonest key meets
    in one task with no more rows than there are shards.
    """
    everywhere = found.withColumn("total", F.sum("n").over(Window.partitionBy(key)))
    return everywhere.filter("total > 1").select("shard", key)


def _located(words: Words, phrases: list[str], length: int) -> np.ndarray:
    """Where runs of ``length`` words start whose phrase of least rank is one of ``phrases``."""
    if not phrases or not words.runs(length).any():
        return np.empty(0, np.int64)
    automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for phrase in phrases:
        automaton.add_word(phrase)
    automaton.make_automaton()
    ends = np.fromiter((end for end, _ in automaton.iter(words.letters().tobytes().decode("utf-32-le"))), np.int64)
    size = len(phrases[0])
    ranks, least = least_phrases(words, length, size)
    found = np.full(len(ranks), np.iinfo(np.uint64).max)
    found[ends - size + 1] = ranks[ends - size + 1]
    return np.flatnonzero(_over_runs(found, length - size + 1, np.minimum) == least)


def _candidates(length: int):
    def run(docs: pa.Table, phrases: pa.Table) -> pa.Table:
        words = Words(docs.column("text"))
        counted = words.digests(_located(words, phrases.column("phrase").to_pylist(), length), length).value_counts()
        shard = pa.array(np.full(len(counted), docs.column("shard")[0].as_py() if docs.num_rows else 0))
        return pa.table({"shard": shard, "digest": counted.field("values"), "n": counted.field("counts")})

    return run


def _removal(length: int):
    def run(docs: pa.Table, digests: pa.Table) -> pa.Table:
        words = Words(docs.column("text"))
        starts = np.flatnonzero(words.runs(length)) if digests.num_rows else np.empty(0, np.int64)
        if len(starts):
            starts = starts[np.asarray(pc.is_in(words.digests(starts, length), value_set=digests.column("digest").combine_chunks()), bool)]
        edges = np.bincount(starts, minlength=len(words.owner) + 1) - np.bincount(starts + length, minlength=len(words.owner) + 1)
        keep = np.cumsum(edges)[:-1] == 0
        kept = np.bincount(words.owner[keep], minlength=docs.num_rows)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(kept)]), pa.int32()), words.texts.filter(pa.array(keep)))
        return pa.table({"doc_id": docs.column("doc_id"), "n_words": words.size, "n_removed": words.size - kept, "text": pc.binary_join(lists, " ")})

    return run


def remove_repeated_passages(docs: DataFrame, words: int = 50) -> DataFrame:
    """``(doc_id, n_words, n_removed, text)`` for each row of ``docs``, without the passages that repeat.

    A word goes when it lies in a run of ``words`` words that also starts anywhere
    else, in the same text or another; so every copy goes, the first one too.
    Words are parted by ASCII white space and compare exactly; those that stay are
    joined by single spaces.

    Only ``doc_id`` and ``text`` are read.  Null, blank and short texts lose
    nothing; null ones come back empty.  Repeated rows repeat each other's
    passages, with and without an id.  No rows give no rows.
    """
    phrase = max(1, words // 3)
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    shards = (docs.agg(F.sum(F.length("text"))).first()[0] or 0) // SHARD_CHARACTERS + 1
    docs = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(shards)).alias("shard"), "doc_id", "text")

    phrases = docs.mapInArrow(_phrases(words, phrase), "shard long, phrase string")
    phrases = _recurring(phrases.groupBy("shard", "phrase").agg(F.count("*").alias("n")), "phrase")
    by_shard = lambda df: df.groupBy("shard")
    found = by_shard(docs).cogroup(by_shard(phrases)).applyInArrow(_candidates(words), "shard long, digest binary, n long")
    repeated = _recurring(found, "digest")
    return by_shard(docs).cogroup(by_shard(repeated)).applyInArrow(_removal(words), "doc_id long, n_words long, n_removed long, text string")
