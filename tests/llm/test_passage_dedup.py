"""Removal of repeated passages against a comparison of all runs of words."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from leaguelens.llm import passage_dedup


def expected(texts, length):
    split = [re.findall("[^\x20\x09-\x0d]+", t or "") for t in texts]
    runs = Counter(tuple(w[i : i + length]) for w in split for i in range(len(w) - length + 1))
    for words in split:
        gone = {i + k for i in range(len(words) - length + 1) if runs[tuple(words[i : i + length])] > 1 for k in range(length)}
        yield len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("length", [1, 2, 5, 12])
def test_removes_what_a_full_comparison_removes(spark, monkeypatch, length):
    monkeypatch.setattr(passage_dedup, "SHARD_CHARACTERS", 3000)
    random.seed(length)
    fresh = lambda n: [f"w{random.randrange(10 ** 6)}" for _ in range(n)]
    shared = [fresh(n) for n in (4, 5, 6, 11, 12, 13, 40)]
    texts = [None, "", " \n\t", "one", "same " * 30, "Same " * 7, "a b " * 20, "x y   z"]
    for _ in range(120):
        words = []
        for _ in range(random.randrange(5)):
            words += fresh(random.randrange(9)) + random.choice(shared)[random.randrange(3) :]
        texts.append("".join(w + random.choice([" ", "  ", "\n", "\t"]) for w in words))
    texts += texts[40:50]
    docs = spark.createDataFrame([(i, t, "extra") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in passage_dedup.remove_repeated_passages(docs, length).collect()}
    assert found == dict(enumerate(expected(texts, length)))


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (1, "b c d e"), (1, None)], "doc_id long, text string")
    found = passage_dedup.remove_repeated_passages(docs, 3).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.text) for r in found) == [(0, 4, ""), (0, 4, ""), (1, 0, ""), (1, 3, "e")]
    assert passage_dedup.remove_repeated_passages(docs.filter("false"), 3).count() == 0
