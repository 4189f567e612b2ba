"""Sampled subword segmentations of a SentencePiece vocabulary, and lossless decoding.

A text is cut before each space, and the lattice of all pieces that spell a
word is filtered forward once for each distinct word of a batch.  Segmentations
are then drawn backward for every occurrence, with random numbers computed from
the row's key, so a row gets the same pieces in every run and on every executor.
Characters that no piece covers become byte pieces, so any text can be restored.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.shingles import mix

SPACE = 0x2581
# Stands for a space mark that is in the text itself; no character has this number.
_OWN_MARK = 0x110000
# Log probability of one byte piece; pieces follow Zipf's law over their rank.
BYTE_LOG = -14.0
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Characters of text handled at a time.
BATCH_CHARACTERS = 2_500_000


class PieceModel:
    """Pieces of a model file with their probabilities, looked up by the hash of their characters."""

    def __init__(self, path: str, sharpness: float = 2.0):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.byte_ids = np.zeros(256, np.int32)
        self.spelling: list[bytes] = [b""] * model.get_piece_size()
        plain = []
        for i in ids:
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.spelling[i] = bytes([int(piece[3:5], 16)])
            else:
                self.spelling[i] = piece.replace(chr(SPACE), " ").encode()
                plain.append((i, piece))
        # The first space mark of a piece is a word's start; pieces with others never match.
        plain = [(i, p) for i, p in plain if chr(SPACE) not in p[1:]]
        self.longest = max(len(p) for _, p in plain)
        self.ids = np.array([i for i, _ in plain], np.int32)
        score = np.array([model.get_score(i) for i, _ in plain])
        rank = np.argsort(np.argsort(-score, kind="stable"), kind="stable")
        # A piece is worth more than its parts only if longer pieces cost less in all,
        # so every piece pays the same entry and a share for its rank.
        self.log = -sharpness * np.log(rank + 20.0)
        hashes = np.zeros(len(plain), np.uint64)
        for k, (_, piece) in enumerate(plain):
            h = np.zeros(1, np.uint64)
            for c in piece:
                h = h * _FACTOR + np.uint64(ord(c) + 1)
            hashes[k] = h[0]
        self.index = pd.Index(mix(hashes))
        self.index.get_indexer(self.index[:1])


@lru_cache(maxsize=2)
def load_model(path: str) -> PieceModel:
    """The model at ``path``, once for each worker process."""
    return PieceModel(path)


def _arcs(model: PieceModel, chars: np.ndarray, stop: np.ndarray) -> tuple[np.ndarray, ...]:
    """Start, end, piece (or ``-1 - character``) and log probability of every lattice arc.

    ``stop`` holds for each character where its word ends.
    """
    starts, ends, pieces, logs = [], [], [], []
    alive = np.arange(len(chars), dtype=np.int32)
    rolled = np.zeros(len(chars), np.uint64)
    for size in range(1, model.longest + 1):
        alive = alive[alive + size <= stop[alive]]
        if not len(alive):
            break
        rolled[alive] = rolled[alive] * _FACTOR + (chars[alive + size - 1] + 1).astype(np.uint64)
        which = model.index.get_indexer(mix(rolled[alive]))
        known = which >= 0
        starts.append(alive[known])
        ends.append(alive[known] + size)
        pieces.append(model.ids[which[known]])
        logs.append(model.log[which[known]])
        if size == 1:
            rest = alive[~known]
            code = chars[rest]
            starts.append(rest)
            ends.append(rest + 1)
            pieces.append((-1 - code).astype(np.int32))
            logs.append(BYTE_LOG * (1.0 + (code > 0x7F) + (code > 0x7FF) + (code > 0xFFFF)))
    return tuple(np.concatenate(x) for x in (starts, ends, pieces, logs))


def sample_words(model: PieceModel, words: list[str], word_of: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pieces of every occurrence in order, and how many each has.

    Occurrence ``k`` is ``words[word_of[k]]`` after a space and draws its random
    numbers from ``seeds[k]``.
    """
    joined = np.frombuffer(("\0" + "\0".join(words)).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    sizes = np.array([len(w) for w in words], np.int32) + np.int32(1)
    first = np.cumsum(sizes, dtype=np.int32) - sizes
    chars = np.where(joined == SPACE, _OWN_MARK, joined)
    chars[first] = SPACE
    stop = np.repeat(first + sizes, sizes)
    start, end, piece, log = _arcs(model, chars, stop)

    # Forward: nodes are character ends; a word's first node stands before its first
    # character.  Arcs of all words with the same distance from their start go together.
    end -= 1
    order = np.argsort(end, kind="stable").astype(np.int32)
    start, node_end, piece, log = start[order], end[order], piece[order], log[order]
    del end, order, joined, stop
    base = np.repeat(first, sizes)
    distance = node_end - base[node_end]
    total = np.full(len(chars) + 1, -np.inf)
    reach = lambda at: np.where(at == base[at], 0.0, total[at - 1])
    by_distance = np.argsort(distance.astype(np.uint16 if len(distance) and distance.max() < 1 << 16 else np.int32), kind="stable").astype(np.int32)
    cuts = np.concatenate([[0], np.cumsum(np.bincount(distance))])
    del distance
    for a, b in zip(cuts[:-1], cuts[1:]):
        arcs = by_distance[a:b]
        if len(arcs):
            value = reach(start[arcs]) + log[arcs]
            heads = np.flatnonzero(np.diff(node_end[arcs], prepend=-1))
            top = np.maximum.reduceat(value, heads)
            spread = np.exp(value - np.repeat(top, np.diff(heads, append=len(arcs))))
            total[node_end[arcs[heads]]] = top + np.log(np.add.reduceat(spread, heads))
    share = np.exp(reach(start) + log - total[node_end])
    heads = np.flatnonzero(np.diff(node_end, prepend=-1))
    del log, by_distance, total
    inside = np.cumsum(share)
    inside -= np.repeat(inside[heads] - share[heads], np.diff(heads, append=len(share)))
    first_arc, last_arc = np.zeros(len(chars), np.int32), np.zeros(len(chars), np.int32)
    first_arc[node_end[heads]], last_arc[node_end[heads]] = heads, np.append(heads[1:], len(share)) - 1

    # Backward: all occurrences draw the piece that ends at their current node.
    del share
    active = np.arange(len(word_of), dtype=np.int32)
    at = (first + sizes - 1)[word_of]
    drawn, count = [], np.zeros(len(word_of), np.int64)
    while len(active):
        seeds = mix(seeds + _FACTOR)
        chance = (seeds >> np.uint64(11)) * 2.0**-53
        arc, limit = first_arc[at], last_arc[at]
        more = np.flatnonzero((inside[arc] < chance) & (arc < limit))
        while len(more):
            arc[more] += 1
            more = more[(inside[arc[more]] < chance[more]) & (arc[more] < limit[more])]
        drawn.append((active, piece[arc]))
        count[active] += 1
        open_ = start[arc] > base[start[arc]]
        active, at, seeds = active[open_], start[arc[open_]] - 1, seeds[open_]
    place = np.cumsum(count)
    pieces = np.empty(place[-1] if len(place) else 0, np.int32)
    for k, (who, what) in enumerate(drawn):
        pieces[place[who] - 1 - k] = what
    return _spell_bytes(model, pieces, count)


def _spell_bytes(model: PieceModel, pieces: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``pieces`` with each ``-1 - character`` replaced by its byte pieces."""
    odd = np.flatnonzero(pieces < 0)
    if not len(odd):
        return pieces, count
    spelled = [chr(SPACE if c == _OWN_MARK else c).encode("utf-8", "surrogatepass") for c in (-1 - pieces[odd].astype(np.int64)).tolist()]
    length = np.ones(len(pieces), np.int64)
    length[odd] = [len(s) for s in spelled]
    result = np.repeat(pieces, length)
    result[np.repeat(pieces < 0, length)] = model.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
    bounds = np.concatenate([[0], np.cumsum(length)])[np.concatenate([[0], np.cumsum(count)])]
    return result, np.diff(bounds)


def encode(model: PieceModel, texts: pa.Array, keys: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Sampled segmentations of all texts in a row, and where each starts; null counts as empty."""
    words = pc.split_pattern(pc.fill_null(texts, ""), " ")
    coded = words.flatten().dictionary_encode()
    per_text = np.diff(np.asarray(words.offsets))
    begin = np.concatenate([[0], np.cumsum(per_text)])
    place = np.arange(begin[-1]) - np.repeat(begin[:-1], per_text)
    row = mix(keys.astype(np.int64).view(np.uint64) * _FACTOR + np.uint64(seed))
    seeds = mix(np.repeat(row, per_text) ^ mix(place.astype(np.uint64)))
    pieces, count = sample_words(model, coded.dictionary.to_pylist(), np.asarray(coded.indices), seeds)
    return pieces, np.concatenate([[0], np.cumsum(count)])[begin]


def decode(model: PieceModel, pieces: np.ndarray) -> str:
    """The text that ``pieces`` were made from."""
    out = io.BytesIO()
    out.writelines(map(model.spelling.__getitem__, pieces.tolist()))
    return out.getvalue()[1:].decode("utf-8", "surrogatepass")


def sample_segmentations(docs: DataFrame, model_path: str, seed: int = 0) -> DataFrame:
    """``(doc_id, pieces, n_pieces, lossless)`` for each row of ``docs``.

    ``pieces`` are ids of the model at ``model_path``, drawn for ``doc_id`` and
    ``seed``; ``lossless`` tells that decoding them gave the text back.  The
    first piece starts with the space that SentencePiece puts before a text.
    Null texts count as empty, rows without an id draw like id 0, and repeated
    rows get equal pieces.  The model file is sent to the executors.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    name = model_path.rsplit("/", 1)[-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(SparkFiles.get(name))
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.utf8_length(batch.column("text")), 0).to_numpy(zero_copy_only=False))
            cuts = np.unique(np.searchsorted(sizes, np.arange(0, sizes[-1] + BATCH_CHARACTERS, BATCH_CHARACTERS), side="left")) if len(sizes) else []
            cuts = sorted({0, batch.num_rows, *(int(c) for c in cuts)})
            for a, b in zip(cuts[:-1], cuts[1:]):
                part = batch.slice(a, b - a)
                pieces, bounds = encode(model, part.column("text"), part.column("key").to_numpy(), seed)
                same = [decode(model, pieces[i:j]) == (t.as_py() or "") for i, j, t in zip(bounds[:-1], bounds[1:], part.column("text"))]
                lists = pa.ListArray.from_arrays(bounds.astype(np.int32), pieces)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists, pa.array(np.diff(bounds)), pa.array(same)], names=["doc_id", "pieces", "n_pieces", "lossless"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("key"))
    return rows.mapInArrow(run, "doc_id long, pieces array<int>, n_pieces long, lossless boolean")
