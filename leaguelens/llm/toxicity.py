"""Toxicity by a weighted lexicon over folded text.

The lexicon is learned from labelled documents: words and word beginnings that
are far more frequent in toxic ones, weighted by their log odds.  Texts are
folded first, so look-alike letters and digits inside words do not hide a term.
An Aho-Corasick automaton finds all terms in one pass, exception phrases take
their words out, and the sum of weights is set against the length of the text.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.quality import held_out
from leaguelens.llm.storage import materialize

# Labelled documents that the lexicon and the scale are learned from, at most; they bound the lexicon, too.
TRAINING_DOCUMENTS = 20_000
# A term needs so many toxic documents and such log odds; a word beginning so many letters.
MIN_DOCUMENTS, MIN_LOG_ODDS, MIN_LETTERS = 4, 3.0, 4

# Phrases in which an otherwise offensive word is harmless.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "clown fish", "pond scum", "soap scum", "sore loser")

# Cyrillic and Greek letters that look like Latin ones, and digits used for letters.
_LOOK_ALIKES = str.maketrans("авекмнорстухіјѕԁαεικνορτυχ", "abekmhopctyxijsdaeikvoptux")
_DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
_INSIDE = re.compile(r"(?<=[^\W\d_])[@$!|](?=[^\W\d_])")
_SYMBOLS = {"@": "a", "$": "s", "!": "i", "|": "l"}
_GAP = re.compile(r"[\W_]+")
_PUNCTUATION = [chr(c) for c in (*range(33, 127), *range(161, 192)) if _GAP.match(chr(c))]


def fold(text: str | None) -> str:
    """Lower-case words with single spaces between and around them; look-alikes become Latin letters."""
    text = (text or "").lower()
    try:
        text.encode("latin-1")
        plain = True
    except UnicodeEncodeError:
        plain = False
        text = unicodedata.normalize("NFKC", text).lower().translate(_LOOK_ALIKES)
    if any(c in text for c in _SYMBOLS):
        text = _INSIDE.sub(lambda m: _SYMBOLS[m.group()], text)
    for digit, letter in _DIGITS.items():
        text = text.replace(digit, letter)
    if plain:
        for c in _PUNCTUATION:
            text = text.replace(c, " ")
    else:
        text = _GAP.sub(" ", text)
    return f" {' '.join(text.split())} "


@dataclass
class Lexicon:
    """Weighted terms, and the scale that turns a text's weight into a probability."""

    terms: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    slope: float = 1.0
    offset: float = -1.0
    _automaton: ahocorasick.Automaton | None = field(default=None, repr=False)

    def automaton(self) -> ahocorasick.Automaton:
        if self._automaton is None:
            self._automaton = ahocorasick.Automaton()
            for term, weight in self.terms.items():
                self._automaton.add_word(f" {term}", (len(term), weight))
            for phrase in self.exceptions:
                self._automaton.add_word(f" {phrase} ", (len(phrase) + 1, 0.0))
            self._automaton.add_word("\0", (0, 0.0))
            self._automaton.make_automaton()
        return self._automaton

    def density(self, text: str | None) -> float:
        """Weight of the terms in ``text`` for its length; each word counts with its longest term."""
        folded = fold(text)
        best: dict[int, tuple[int, float]] = {}
        excused = []
        for end, (length, weight) in self.automaton().iter(folded):
            start = end - length
            if not weight:
                excused.append((start, end))
            best[start] = max(best.get(start, (0, 0.0)), (length, weight))
        total = sum(w for at, (_, w) in best.items() if not any(a <= at < b for a, b in excused))
        return float(np.log1p(100 * total / (folded.count(" ") + 50)))

    def score(self, densities: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.slope * densities + self.offset)))

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_automaton": None}


def fit_scale(density: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> tuple[float, float]:
    """Slope and offset of a logistic curve over ``density``, slightly regularised; the slope is not negative."""
    x = np.column_stack([density, np.ones(len(density))])
    w = np.zeros(2)
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slack = np.diag([1e-2, 1e-3])
        w = w + np.linalg.solve((x.T * (p * (1 - p) + 1e-9)) @ x + slack, x.T @ (toxic - p) - slack @ w)
    return max(0.0, float(w[0])), float(w[1])


def _learn(sample: DataFrame) -> dict[str, float]:
    """Terms and weights from ``(text, toxic)`` rows."""
    sizes = {bool(t): n for t, n in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return {}

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                counts[toxic].update(set(fold(text).split()))
        for toxic in (0, 1):
            yield pa.RecordBatch.from_pydict({"word": pa.array(list(counts[toxic]), pa.string()), "toxic": pa.array([toxic] * len(counts[toxic]), pa.int32()), "n": pa.array(list(counts[toxic].values()), pa.int64())})

    counted = sample.select("text", "toxic").mapInArrow(words, "word string, toxic int, n long")
    counted = counted.groupBy("word").agg(F.sum(F.expr("IF(toxic = 1, n, 0)")).alias("bad"), F.sum(F.expr("IF(toxic = 0, n, 0)")).alias("good"))
    starts = F.expr(f"IF(length(word) > {MIN_LETTERS}, transform(sequence({MIN_LETTERS}, length(word)), n -> substring(word, 1, n)), array(word))")
    terms = counted.select(F.explode(starts).alias("term"), "bad", "good").groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    odds = F.log((F.col("bad") + 0.1) / F.lit(sizes[True])) - F.log((F.col("good") + 1.0) / F.lit(sizes[False]))
    terms = terms.filter(F.col("bad") >= MIN_DOCUMENTS).select("term", odds.alias("weight"), "bad").filter(F.col("weight") >= MIN_LOG_ODDS)
    return {t: w for t, w, _ in terms.orderBy("term").collect()}


def learn_lexicon(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> Lexicon:
    """A lexicon from at most ``TRAINING_DOCUMENTS`` labelled documents that are not held out."""
    marks = labels.select(F.col("doc_id").cast("long"), F.col(label).cast("int").alias("toxic"))
    marks = marks.filter("doc_id IS NOT NULL AND toxic IN (0, 1)").filter(~held_out()).dropDuplicates(["doc_id"])
    marks = marks.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    # The sample's ids are bounded, so sending them to every task spares a shuffle of all texts.
    sample = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(marks), "doc_id")
    sample = materialize(sample.select("text", "toxic"), "toxicity")
    lexicon = Lexicon(_learn(sample))
    if lexicon.terms:
        measured = sample.select("toxic", "text").mapInArrow(_densities(lexicon, "toxic"), "toxic int, density double").toPandas()
        lexicon.slope, lexicon.offset = fit_scale(measured["density"].to_numpy(), measured["toxic"].to_numpy())
    return lexicon


def _densities(lexicon: Lexicon, keep: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [lexicon.density(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column(keep), pa.array(values, pa.float64())], names=[keep, "density"])

    return run


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for each row of ``docs``.

    ``score`` is the probability that the text is toxic and ``predicted`` is 1
    from ``threshold`` on.  Only ``doc_id`` and ``text`` are read from ``docs``;
    labels of held-out ids, other than 0 and 1 or without an id are not used.
    Null texts count as empty and score like texts without any term.  Without
    usable labels of both kinds there are no terms and no text is called toxic.
    """
    lexicon = learn_lexicon(docs, labels)
    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(_densities(lexicon, "doc_id"), "doc_id long, density double")
    score = 1 / (1 + F.exp(-(F.lit(lexicon.slope) * F.col("density") + F.lit(lexicon.offset))))
    scored = scored.select("doc_id", held_out().alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
