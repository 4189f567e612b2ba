"""Document quality by a regularised quadratic discriminant on text statistics.

Each class is a Gaussian over transformed statistics of a document: how much of
it is upper case, digits, symbols or separators, and how often words repeat.
Class means and covariances are sums over all labelled rows, so training needs
one aggregation.  Covariances are shrunk towards the pooled variances, factored
once, and a document's score comes from the difference of its Mahalanobis
log-densities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.shingles import word_hashes
from leaguelens.llm.storage import materialize, without

# Bytes counted together; all others are letters without case or parts of them.
BYTE_CLASSES = [
    b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", b".,;:?'\"()-", b"!", b"|", b"#$%&*+/<=>@[\\]^_`{}~",
]
FEATURES = len(BYTE_CLASSES) + 4


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of transformed statistics for each text; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    encoded = [t.encode() if t else b"" for t in texts.to_pylist()]
    sizes = np.array([len(t) for t in encoded], np.int64)
    raw = np.frombuffer(b"".join(encoded), np.uint8)
    full = np.flatnonzero(sizes)
    at = np.concatenate([[0], np.cumsum(sizes[full])[:-1]]).astype(np.int64)
    shares = np.zeros((len(sizes), len(BYTE_CLASSES)))
    for k, group in enumerate(BYTE_CLASSES):
        member = np.zeros(256, np.int32)
        member[list(group)] = 1
        if len(full):
            shares[full, k] = np.add.reduceat(member[raw], at) / sizes[full]
    hashes, starts = word_hashes(texts)
    words = np.diff(starts)
    repeats, echoes = np.zeros(len(sizes)), np.zeros(len(sizes))
    for i in np.flatnonzero(words):
        own = hashes[starts[i] : starts[i + 1]]
        repeats[i] = 1 - len(np.unique(own)) / len(own)
        echoes[i] = np.count_nonzero(own[1:] == own[:-1]) / len(own)
    # Frequent words repeat more in longer texts, so repetition is taken relative to length.
    return np.column_stack([np.sqrt(shares), np.log1p(words), np.sqrt(repeats), np.sqrt(echoes), np.log1p(sizes / np.maximum(words, 1))])


@dataclass
class Discriminant:
    """Two Gaussians with cached Cholesky factors, and the log odds of their classes."""

    means: np.ndarray
    factors: np.ndarray
    log_odds: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of the second class for each row."""
        density = []
        for mean, factor in zip(self.means, self.factors):
            z = np.linalg.solve(factor, (x - mean).T)
            density.append(-0.5 * (z * z).sum(axis=0) - np.log(np.diag(factor)).sum())
        return 1 / (1 + np.exp(-np.clip(self.log_odds + density[1] - density[0], -500, 500)))


def fit_discriminant(count: np.ndarray, total: np.ndarray, products: np.ndarray, shrinkage: float = 0.1) -> Discriminant:
    """The model from row counts, sums and summed outer products of both classes.

    ``shrinkage`` is the share of the pooled diagonal in each covariance.  A
    class without rows gets the pooled mean.
    """
    all_rows = max(count.sum(), 1)
    centre = total.sum(axis=0) / all_rows
    pooled = np.diag(products.sum(axis=0)) / all_rows - centre**2
    means, factors = [], []
    for n, s, p in zip(count, total, products):
        mean = s / n if n else centre
        own = p / n - np.outer(mean, mean) if n else np.diag(pooled)
        means.append(mean)
        factors.append(np.linalg.cholesky((1 - shrinkage) * own + shrinkage * np.diag(np.maximum(pooled, 0)) + 1e-6 * np.eye(len(mean))))
    return Discriminant(np.array(means), np.array(factors), float(np.log((count[1] + 1) / (count[0] + 1))))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """Whether a row is kept from training: a fifth of all ids, by their checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def _statistics(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                values = pa.FixedSizeListArray.from_arrays(pa.array(text_statistics(part.column("text")).reshape(-1)), FEATURES)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), values.cast(pa.list_(pa.float64()))], names=["doc_id", "x"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, x array<double>")


def _sums(rows: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row counts, sums and outer products by label, added up on the executors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, FEATURES + 1, FEATURES + 1))
        for batch in batches:
            x = np.array(batch.column("x").to_pylist()).reshape(-1, FEATURES)
            x = np.column_stack([np.ones(len(x)), x])
            label = batch.column("label").to_numpy()
            for k in (0, 1):
                sums[k] += x[label == k].T @ x[label == k]
        flat = sums.reshape(-1)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat))), pa.array(flat)], names=["at", "v"])

    added = rows.select("x", F.col("label").cast("int")).mapInArrow(run, "at long, v double").groupBy("at").agg(F.sum("v").alias("v"))
    sums = np.zeros(2 * (FEATURES + 1) ** 2)
    for at, v in added.collect():
        sums[at] = v
    sums = sums.reshape(2, FEATURES + 1, FEATURES + 1)
    return sums[:, 0, 0], sums[:, 0, 1:], sums[:, 1:, 1:]


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, label: str = "quality") -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for each row of ``docs``.

    ``score`` is the probability that the text is of good quality (label 1) and
    ``predicted`` is 1 from ``threshold`` on.  Only ``doc_id`` and ``text`` are
    read from ``docs``; labels of held-out ids, other than 0 and 1 or without an
    id are not used.  Null texts count as empty and are scored like any other;
    without any usable label every score is 0.5.
    """
    known = materialize(_statistics(docs), "quality")
    marks = labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("label"))
    marks = marks.filter("label IN (0, 1)").filter(~held_out()).dropDuplicates(["doc_id"])
    model = fit_discriminant(*_sums(known.join(marks, "doc_id")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column("x").to_pylist()).reshape(-1, FEATURES)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], names=["doc_id", "score"])

    scored = known.mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``docs`` without the documents whose quality score is below ``threshold``.

    Rows without an id have no identity to reject and stay.
    """
    return without(docs, score_quality(docs, labels, threshold).filter("predicted = 0 AND doc_id IS NOT NULL"))
