"""Importance resampling against a version that goes through one document at a time."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from leaguelens.llm import resampling

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def features(text, longest):
    text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(text)
    return [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


def expected(docs, target, percent, longest, min_words, buckets, seed):
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s, t = (Counter(bucket(f) for text in texts for f in features(text, longest)[0]) for texts in ([d[1] for d in docs], target))
    total_s, total_t = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (total_s + buckets) / ((s[b] + 1) * (total_t + buckets))))
    rows = []
    for doc_id, text in docs:
        found, n_words = features(text, longest)
        weight = sum(gain(bucket(f)) for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n_words])
    able = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: i + 1 for i, r in enumerate(able[: len(able) * percent // 100])}
    return {r[0]: (*r[1:4], ranks.get(r[0])) for r in rows}


@pytest.mark.parametrize("longest", [1, 2, 3])
def test_ranks_as_one_document_at_a_time(spark, longest):
    vocabulary = ["Rook", "pawn", "é", "İx", "knight7", "draw", "the", "of", "a b", "mate"]
    docs = [(0, None), (1, ""), (2, "\n \n--"), (3, "one\ntwo"), (4, "\n\nRook\n\npawn  rook,PAWN\n")]
    for i in range(5, 300):
        words = [vocabulary[(i * k + k * k) % (4 + i % 7)] for k in range(i % 45)]
        docs.append((i, "".join(w + (" ", "\n", ", ", " - ")[(i + k) % 4] for k, w in enumerate(words)) + "\nthe same last line of all"))
    target = ["pawn rook mate mate", None, "knight7 of\nthe draw"]
    found = resampling.importance_ranks(
        spark.createDataFrame([(i, t, "extra") for i, t in docs], "doc_id long, text string, score string"),
        spark.createDataFrame([(t,) for t in target], "text string"), 30, longest, 12, 500, 7).collect()
    assert {r[0]: tuple(r[1:]) for r in found} == expected(docs, target, 30, longest, 12, 500, 7)
    assert len(found) == len(docs) and sum(r.rank is not None for r in found) > 20


def test_empty_tables_and_rows_without_id(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert resampling.importance_ranks(empty, empty).count() == 0
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id long, text string")
    found = resampling.importance_ranks(docs, empty, 100, 1, 1).collect()
    assert sorted(r.rank for r in found) == [1, 2, 3, 4]
    assert resampling.resample(docs, empty, 100, min_words=1).count() == 2
