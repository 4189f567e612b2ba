"""Token ids of a corpus in wavelet matrices, one for each shard.

A shard holds the ids of consecutive documents.  Its alphabet, the ids that
occur in it, is numbered densely, and one bit plane is kept for each bit of
those numbers, sorted stably by the bits before.  With counts of set bits at
regular places the planes answer which id stands at a position (access), how
often an id occurs before a position (rank) and where its k-th occurrence is
(select), without being unpacked.  Shards are rows of Parquet files, so Spark's
writers commit them and any executor can read them again.
"""

from __future__ import annotations

import os
import string
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Bits between two stored counts of set bits; characters of text in a shard, about.
RANK_BITS = 512
SHARD_CHARACTERS = 16_000_000

SHARD = (
    "shard long, n long, alphabet binary, planes array<binary>, ranks array<binary>, zeros array<long>, "
    "doc_ids binary, starts binary")


@dataclass
class WaveletMatrix:
    """A sequence of ids as bit planes, most significant first, with rank directories."""

    n: int
    alphabet: np.ndarray
    planes: list[np.ndarray]
    ranks: list[np.ndarray]
    zeros: list[int]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        used = np.flatnonzero(np.bincount(ids)) if len(ids) else np.empty(0, np.int64)
        dense = np.zeros(int(used[-1]) + 1 if len(used) else 1, np.uint32)
        dense[used] = np.arange(len(used))
        values = dense[ids].astype(np.uint16 if len(used) <= 1 << 16 else np.uint32)
        planes, ranks, zeros = [], [], []
        for bit in reversed(range(max(1, int(len(used) - 1).bit_length()))):
            high = (values & values.dtype.type(1 << bit)) != 0
            plane = np.packbits(high)
            planes.append(plane)
            words = np.zeros(-(-len(plane) // (RANK_BITS // 8)) * (RANK_BITS // 64), np.uint64)
            words.view(np.uint8)[: len(plane)] = plane
            ones = np.bitwise_count(words).reshape(-1, RANK_BITS // 64).sum(axis=1)
            ranks.append(np.concatenate([[0], np.cumsum(ones)]).astype(np.uint32))
            low = np.compress(~high, values)
            zeros.append(len(low))
            values = np.concatenate([low, np.compress(high, values)])
        return cls(len(ids), used.astype(np.uint32), planes, ranks, zeros)

    def _ones(self, level: int, at: int) -> int:
        """Set bits of a plane before position ``at``."""
        block = at // RANK_BITS
        rest = np.unpackbits(self.planes[level][block * RANK_BITS // 8 : -(-at // 8)])[: at - block * RANK_BITS]
        return int(self.ranks[level][block]) + int(rest.sum())

    def access(self, at: int) -> int:
        """The id at position ``at``."""
        value = 0
        for level, plane in enumerate(self.planes):
            bit = int(plane[at >> 3]) >> (7 - (at & 7)) & 1
            ones = self._ones(level, at)
            at = self.zeros[level] + ones if bit else at - ones
            value = 2 * value + bit
        return int(self.alphabet[value])

    def _narrow(self, token: int, until: int) -> tuple[int, int] | None:
        """Where the occurrences of ``token`` before ``until`` lie after the last plane."""
        code = int(np.searchsorted(self.alphabet, token))
        if code >= len(self.alphabet) or self.alphabet[code] != token:
            return None
        a, b = 0, until
        for level in range(len(self.planes)):
            x, y = self._ones(level, a), self._ones(level, b)
            set_ = code >> (len(self.planes) - 1 - level) & 1
            a, b = (self.zeros[level] + x, self.zeros[level] + y) if set_ else (a - x, b - y)
        return a, b

    def count(self, token: int, until: int | None = None) -> int:
        """How often ``token`` occurs before position ``until``, by default in all."""
        found = self._narrow(token, self.n if until is None else until)
        return found[1] - found[0] if found else 0

    def find(self, token: int, k: int) -> int:
        """Position of occurrence ``k`` of ``token``, counted from 0."""
        if not 0 <= k < self.count(token):
            raise IndexError(f"id {token} has no occurrence {k}")
        low, high = 0, self.n
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.count(token, middle + 1) > k else (middle + 1, high)
        return low

    def decode(self) -> np.ndarray:
        """All ids in order, undoing the planes from last to first."""
        values = np.zeros(self.n, np.uint16 if len(self.alphabet) <= 1 << 16 else np.uint32)
        # After the last plane equal codes lie together; each plane puts its bits back.
        for bit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            high = np.unpackbits(plane, count=self.n).view(bool)
            before = np.empty_like(values)
            before[np.flatnonzero(~high)] = values[:zeros]
            before[np.flatnonzero(high)] = values[zeros:] | values.dtype.type(1 << bit)
            values = before
        return self.alphabet[values] if self.n else np.empty(0, np.uint32)


# Byte-level vocabularies write a byte that is no visible Latin-1 character as one
# from U+0100 on, in order.
_BYTE_LETTERS = np.arange(256, dtype="<u2")
_BYTE_LETTERS[[*range(33), *range(127, 161), 173]] = np.arange(256, 324)
# Words of letters up to U+024F whose lower case is one letter for each.
_LETTERS = "^[A-Za-zªµºÀ-ÖØ-öø-įı-ɏ]+"
_LATIN = f"{_LETTERS}$"
# Ids of so many words are kept for later batches, besides those of one batch.
_KNOWN_WORDS = 400_000


def _in_order(flat: np.ndarray, size: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The pieces of ``flat``, ``size`` long each, put in a row as ``order`` names them."""
    length = size[order]
    ends = np.cumsum(length)
    first = np.cumsum(size) - size
    return flat[np.repeat(first[order] - ends + length, length) + np.arange(ends[-1] if len(ends) else 0)]


class WordEncoder:
    """Token ids of whole texts, encoding each distinct word of a batch once.

    The tokenizer drops white space and never joins words across it, so the ids
    of a text are those of its words in order.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, list[int]] = {}

    def _learn(self, texts: list[str], latin: list[bool]) -> None:
        """Keep the ids of words or parts of words."""
        # Latin letters are one piece to the tokenizer whose bytes are certain, so the
        # merges can be asked for directly.
        words = [text for text, direct in zip(texts, latin) if direct]
        letters = _BYTE_LETTERS[np.frombuffer("\n".join(words).encode(), np.uint8)].tobytes().decode("utf-16-le")
        merge = self.tokenizer.model.tokenize
        for text, spelling in zip(words, letters.split(chr(_BYTE_LETTERS[10]))):
            self.known[text] = [t.id for t in merge(spelling)]
        for text, direct in zip(texts, latin):
            if not direct:
                self.known[text] = self.tokenizer.encode(text, add_special_tokens=False).ids

    def _spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all ``words`` in a row, and how many each has.

        Latin words are lower-cased and parted from the ASCII marks after them, so
        their spellings share one entry; other words stay whole.
        """
        core = pc.ascii_rtrim(words, string.punctuation)
        latin = pc.match_substring_regex(core, _LATIN)
        tails = pc.if_else(latin, pc.replace_substring_regex(words, _LETTERS, ""), "").dictionary_encode()
        cores = pc.if_else(latin, pc.utf8_lower(core), words).dictionary_encode()
        units = pa.concat_arrays([cores.dictionary, tails.dictionary])
        texts = units.to_numpy(zero_copy_only=False).tolist()
        new = [i for i, text in enumerate(texts) if text not in self.known]
        self._learn([texts[i] for i in new], pc.match_substring_regex(units.take(pa.array(new, pa.int64())), _LATIN).to_pylist())
        spelled = [self.known[text] for text in texts]
        if len(self.known) > _KNOWN_WORDS:
            # The words of this batch are the likeliest to come again.
            self.known = dict(zip(texts, spelled))
        size = np.fromiter(map(len, spelled), np.int64, len(spelled))
        flat = np.fromiter(chain.from_iterable(spelled), np.uint32, int(size.sum()))
        order = np.column_stack([np.asarray(cores.indices), np.asarray(tails.indices) + len(cores.dictionary)]).reshape(-1)
        return _in_order(flat, size, order), size[order].reshape(-1, 2).sum(axis=1)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each closed by ``end_id``, and where each starts (one more than texts)."""
        words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
        coded = words.flatten().dictionary_encode()
        flat, size = self._spell(coded.dictionary)
        flat, size = np.append(flat, np.uint32(end_id)), np.append(size, 1)
        offsets = np.asarray(words.offsets).astype(np.int64) - words.offsets[0].as_py()
        order = np.insert(np.asarray(coded.indices).astype(np.int64), offsets[1:], len(size) - 1)
        ends = np.concatenate([[0], np.cumsum(size[order])])
        return _in_order(flat, size, order), ends[offsets + np.arange(len(offsets))]


@lru_cache(maxsize=2)
def load_encoder(path: str) -> WordEncoder:
    """The tokenizer at ``path``, once for each worker process."""
    return WordEncoder(path)


def _batches_of(batches: Iterator[pa.RecordBatch], characters: int) -> Iterator[pa.Table]:
    """The rows of ``batches`` in order, in tables of about ``characters`` of text."""
    held, size = [], 0
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            part = batch.slice(at, 500)
            held.append(part)
            size += pc.sum(pc.utf8_length(part.column("text"))).as_py() or 0
            if size >= characters:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def write_tokens(docs: DataFrame, tokenizer_path: str, path: str, end_id: int = 1) -> None:
    """Write the token ids of ``docs`` to a new store at ``path``, in ascending order of ``doc_id``.

    Each document is its whole text's ids without special tokens, then
    ``end_id``.  Null texts count as empty; rows without an id come first;
    repeated rows are stored each.  Only ``doc_id`` and ``text`` are read.  The
    tokenizer file is sent to the executors.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_path)
    name = tokenizer_path.rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(SparkFiles.get(name))
        for k, table in enumerate(_batches_of(batches, SHARD_CHARACTERS)):
            ids, starts = encoder.encode(table.column("text").combine_chunks(), end_id)
            matrix = WaveletMatrix.build(ids)
            keys = pc.fill_null(table.column("doc_id"), np.iinfo(np.int64).min).to_numpy()
            row = {
                "shard": k + (int(table.column("part")[0].as_py()) << 33), "n": matrix.n, "alphabet": matrix.alphabet.tobytes(), "planes": [p.tobytes() for p in matrix.planes],
                "ranks": [r.tobytes() for r in matrix.ranks], "zeros": matrix.zeros, "doc_ids": keys.tobytes(), "starts": starts.tobytes()}
            yield pa.RecordBatch.from_pylist([row], schema=_schema())

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id").withColumn("part", F.spark_partition_id())
    rows.mapInArrow(run, SHARD).write.option("compression", "zstd").parquet(path)


def _schema() -> pa.Schema:
    binary, lists = pa.binary(), pa.list_(pa.binary())
    return pa.schema([("shard", pa.int64()), ("n", pa.int64()), ("alphabet", binary), ("planes", lists), ("ranks", lists), ("zeros", pa.list_(pa.int64())), ("doc_ids", binary), ("starts", binary)])


def open_shard(row: dict) -> tuple[WaveletMatrix, np.ndarray, np.ndarray]:
    """The matrix of one stored row, its document ids and where each document starts."""
    read = lambda b, t: np.frombuffer(b, t)
    matrix = WaveletMatrix(row["n"], read(row["alphabet"], np.uint32), [read(p, np.uint8) for p in row["planes"]], [read(r, np.uint32) for r in row["ranks"]], list(row["zeros"]))
    return matrix, read(row["doc_ids"], np.int64), read(row["starts"], np.int64)


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of each document, from the stored bit planes.

    ``start`` counts the ids of all documents before it in the store, and the
    checksum covers the ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                matrix, keys, starts = open_shard(row)
                ids = matrix.decode().astype("<u4")
                sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts[:-1], starts[1:])]
                yield pa.RecordBatch.from_arrays([
                    pa.array([row["shard"]] * len(keys), pa.int64()), pa.array(keys, mask=keys == np.iinfo(np.int64).min), pa.array(starts[:-1]),
                    pa.array(np.diff(starts)), pa.array(sums, pa.int64())], names=["shard", "doc_id", "at", "n_tokens", "ids_crc32"])

    shards = spark.read.parquet(path)
    # One row for each shard, so the running sum is over a short table.
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    offsets = shards.select("shard", F.coalesce(before, F.lit(0)).alias("before"))
    found = shards.mapInArrow(run, "shard long, doc_id long, at long, n_tokens long, ids_crc32 long").join(offsets, "shard")
    return found.select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")
