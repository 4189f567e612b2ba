"""Near-duplicate operators against brute-force versions on small made-up rows."""

from __future__ import annotations

import numpy as np
import pytest

from leaguelens.llm import decontamination, embedding_dedup, minhash_dedup, quality
from leaguelens.llm.components import connected_components


def smallest_reachable(ids, links):
    of = {i: i for i in ids}
    for _ in ids:
        for a, b in links:
            of[a] = of[b] = min(of[a], of[b])
    return of


def test_components_follow_long_chains(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame([(a, b) for a, b in edges], "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(1, 41)}, 95: 90, 100: 90}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def shingles(text, size):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_documents_link_as_full_sets_do(spark):
    rng = np.random.default_rng(1)
    words = [f"w{i}" for i in range(300)]
    texts = ["", None, "  \n", "one two", "One  two", "a b c d", "A b\tc d"]
    for _ in range(12):
        base = list(rng.choice(words, 90))
        for changes in range(8):
            copy = base.copy()
            for at in rng.integers(0, 90, changes):
                copy[at] = "changed"
            texts.append(" ".join(copy))
    rows = [(i, t, "extra") for i, t in enumerate(texts)]
    sets = {i: shingles(t, 4) for i, t, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = smallest_reachable(list(sets), links)
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = minhash_dedup.near_duplicates(docs.union(docs.limit(1)), shingle_words=4).distinct().collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(s), expected[i], expected[i] == i) for i, s in sets.items()}


def test_rows_without_id_stay_and_repeated_rows_go(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (2, "A b c d e f"), (None, "a b c d e f"), (3, None)], "doc_id long, text string")
    assert sorted((r.doc_id or 0) for r in minhash_dedup.drop_near_duplicates(docs).collect()) == [0, 1, 3]
    assert minhash_dedup.near_duplicates(docs.filter("false")).count() == 0


def test_different_texts_with_one_id_are_compared_apart(spark):
    rows = [(3, "a b c d e f"), (5, "a b c d e f"), (5, "u v w x y z"), (5, "u v w x y z"), (5, "k l m n o p"), (7, "k l m n o p")]
    kept = minhash_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == ["a b c d e f", "k l m n o p", "u v w x y z"]


def test_one_row_each_when_ids_repeat(spark):
    # Id 5 has three texts; its second one equals that of id 7, its third has no copy.
    rows = [(3, "a b c d e f"), (5, "a b c d e f"), (5, "k l m n o p"), (5, "u v w x y z"), (7, "k l m n o p"), (8, None)]
    found = minhash_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=4).collect()
    assert sorted((r.doc_id, r.component_id, r.kept) for r in found) == [(3, 3, True), (5, 3, False), (5, 5, True), (5, 5, True), (7, 5, False), (8, 8, True)]


def test_many_copies_are_joined_in_slices(spark, monkeypatch):
    monkeypatch.setattr(minhash_dedup, "COPIES", 10)
    docs = spark.range(300).selectExpr("id AS doc_id", "IF(id % 3 = 0, 'one text that many copy', concat('no copy of text ', id)) AS text")
    found = {r.doc_id: r.component_id for r in minhash_dedup.near_duplicates(docs).collect()}
    assert found == {i: 0 if i % 3 == 0 else i for i in range(300)}


def test_filters_keep_columns_of_any_name(spark):
    names = ["own_id", "first_text", "a.b", "row", "dropped_id", "component"]
    rows = [(i, f"one{i} two{i} three{i} four{i} five{i} six{i}", *names) for i in range(3)]
    docs = spark.createDataFrame(rows, ["doc_id", "text", *names])
    items = spark.createDataFrame([(1, rows[1][1])], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for kept, left in ((minhash_dedup.drop_near_duplicates(docs), [0, 1, 2]), (decontamination.drop_contaminated(docs, items), [0, 2])):
        assert kept.columns == docs.columns and sorted(map(tuple, kept.collect())) == [rows[i] for i in left]
    assert quality.drop_low_quality(docs, labels).columns == docs.columns


def test_vectors_link_by_label_and_cosine(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(60, 16))
    vectors = np.repeat(centres, 20, axis=0) + rng.normal(size=(1200, 16)) * 0.22
    labels = rng.integers(0, 3, 1200)
    rows = [(i, [float(x) for x in v], int(k)) for i, (v, k) in enumerate(zip(vectors, labels))]
    odd = [(2000, None, 1), (2001, [0.0] * 16, 1), (2002, [float("nan")] * 16, 1), (2003, rows[0][1], None), (2004, [None] + [1.0] * 15, 1), (2005, rows[0][1], rows[0][2]), (2006, [1.0, 0.0], 1), (2007, [2.0, 0.0], 1)]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & (labels[:, None] == labels)
    links = [(int(a), int(b)) for a, b in zip(*np.nonzero(np.triu(near, 1)))]
    links += [(2006, 2007), (0, 2005)] + [(int(b), 2005) for b in np.flatnonzero(near[0]) if b]
    expected = smallest_reachable([r[0] for r in rows + odd], links)
    degree = {i: 0 for i in expected}
    for a, b in links:
        degree[a] += 1
        degree[b] += 1
    found = embedding_dedup.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()
    # The search may miss a rare link across cell borders, but makes up none.
    right = sum(r.n_links == degree[r.vec_id] and r.component_id == expected[r.vec_id] for r in found)
    assert all(r.n_links <= degree[r.vec_id] for r in found) and right >= 0.99 * len(expected) and len(found) == len(expected)


@pytest.mark.parametrize("dimensions, exact", [(8, True), (8, False), (64, False)])
def test_links_across_cells_are_found(spark, dimensions, exact):
    rng = np.random.default_rng(dimensions)
    vectors = np.repeat(rng.normal(size=(400, dimensions)), 8, axis=0) + rng.normal(size=(3200, dimensions)) * 0.25
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.93).sum(axis=1) - 1
    # Lengths whose squares are out of range change no cosine.
    rows = [(i, [float(x) for x in v * 10.0 ** (-200, 0, 200)[i % 3]], 1) for i, v in enumerate(vectors)]
    found = embedding_dedup.near_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"), exact=exact).collect()
    links = np.array([r.n_links for r in sorted(found)])
    assert (links <= expected).all() and links.sum() >= (1 if exact else 0.999) * expected.sum() > 0
