"""Word shingles of whole texts as 64-bit hashes, computed a batch at a time."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * _MIX[0]
    h = (h ^ (h >> np.uint64(27))) * _MIX[1]
    return h ^ (h >> np.uint64(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and where each text's words start (one more than texts).

    Words are split at ASCII white space after lower-casing A to Z.  Null and
    blank texts have no words.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "")
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.ascii_lower(texts)))
    flat, starts = words.flatten(), np.asarray(words.offsets).astype(np.int64) - words.offsets[0].as_py()
    coded = flat.dictionary_encode()
    known = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    hashes = known[np.asarray(coded.indices)] if len(flat) else np.empty(0, np.uint64)
    real = np.asarray(pc.not_equal(flat, ""), dtype=bool) if len(flat) else np.empty(0, bool)
    before = np.concatenate([[0], np.cumsum(real)])
    return hashes[real], before[starts]


def shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A shingle is ``size`` words in a row.  A text with fewer words has its whole
    word sequence as one shingle; a text without words has an empty set.
    """
    words, starts = word_hashes(texts)
    rolled = np.zeros(len(words), np.uint64)
    n = max(0, len(words) - size + 1)
    for k in range(size):
        rolled[:n] = rolled[:n] * _STEP + words[k : k + n]
    rolled = mix(rolled)
    sets = []
    for a, b in zip(starts[:-1], starts[1:]):
        if b - a >= size:
            sets.append(np.unique(rolled[a : b - size + 1]))
        elif b > a:
            short = np.full(1, b - a, np.uint64)
            for k in range(a, b):
                short = short * _STEP + words[k : k + 1]
            sets.append(mix(short))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets
