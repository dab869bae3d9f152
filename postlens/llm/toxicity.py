"""Score whole documents for toxicity by weak supervision.

Many weak voters look at a text: a short lexicon of insults, word beginnings
and words found in labelled documents, and patterns such as shouting. A
generative label model estimates how often each voter speaks up in toxic and in
clean documents and how far voters repeat each other, treats the human label as
one more fallible voter, and gives each labelled document a posterior. A
logistic regression trained on the posteriors scores every document.

Voters are chosen and the models are fitted on at most ``labelled_rows``
documents of each label; scoring covers every row and whole texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common English insults, so that scores mean something before there are labels.
LEXICON = ("bastard", "clown", "disgusting", "dumb", "fool", "idiot", "imbecile", "jerk", "loser", "moron", "pathetic",
           "scum", "stupid", "trash", "vermin", "worthless")
BEGINNINGS = (4, 5, 6, 7)
TIMES = (1, 3)
REMEMBERED_WORDS = 100_000
LABELLED_ROWS = 10_000
_WORDS = re.compile(r"[^\W_]+")
_SHOUTED = ("!!", 8)

Voter = tuple[str, int]


def _words(text: str | None) -> list[str]:
    return _WORDS.findall(text.lower()) if text else []


def _patterns(word: str) -> tuple[str, ...]:
    """The word itself, and its beginnings marked with a star."""
    return (word, *(f"{word[:n]}*" for n in BEGINNINGS if len(word) >= n))


def found_patterns(text: str | None) -> Counter:
    found: Counter = Counter()
    for word, n in Counter(_words(text)).items():
        for pattern in _patterns(word):
            found[pattern] += n
    return found


class Votes:
    """Which of the given voters (pattern, least number of times) speak up for a text."""

    def __init__(self, voters: list[Voter]):
        self.patterns = {p: i for i, p in enumerate(dict.fromkeys(p for p, _ in voters))}
        self.of = np.array([self.patterns[p] for p, _ in voters], dtype=np.int64)
        self.least = np.array([n for _, n in voters])
        self.places = lru_cache(maxsize=REMEMBERED_WORDS)(self._places)

    def _places(self, word: str) -> tuple[int, ...]:
        return tuple(i for p in _patterns(word) if (i := self.patterns.get(p)) is not None)

    def __call__(self, text: str | None) -> np.ndarray:
        hits = list(chain.from_iterable(map(self.places, _words(text))))
        counts = np.bincount(np.array(hits, dtype=np.int64), minlength=len(self.patterns))
        return np.append(counts[self.of] >= self.least, (text or "").count(_SHOUTED[0]) >= _SHOUTED[1])


class VoteTable:
    """The votes of many documents by voter number. Few voters speak up in a document, so only these are held."""

    def __init__(self, rows: list[np.ndarray], width: int):
        self.rows, self.width = rows, width
        self.docs = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
        self.voters = np.concatenate([np.zeros(0, dtype=np.int32), *rows]).astype(np.int32)

    def by_voter(self, of_docs: np.ndarray) -> np.ndarray:
        """For each voter, the sum over the documents it speaks up in."""
        return np.bincount(self.voters, weights=of_docs[self.docs], minlength=self.width)

    def by_document(self, of_voters: np.ndarray) -> np.ndarray:
        """For each document, the sum over the voters that speak up in it."""
        return np.bincount(self.docs, weights=of_voters[self.voters], minlength=len(self.rows))

    def repeats(self, labels: np.ndarray) -> np.ndarray:
        """For each voter, its summed correlation with all voters, itself included, within the labelled classes."""
        toxic, clean = self.by_voter(labels), self.by_voter(1 - labels)
        n_toxic, n_clean = max(1.0, labels.sum()), max(1.0, (1 - labels).sum())
        spread = np.sqrt(np.maximum(toxic + clean - toxic**2 / n_toxic - clean**2 / n_clean, 0)) + 1e-9
        docs = np.split(self.docs[np.argsort(self.voters, kind="stable")], np.cumsum(np.bincount(self.voters, minlength=self.width))[:-1])
        summed = np.ones(self.width)
        for i, found in enumerate(docs):
            if len(found):
                both = np.bincount(np.concatenate([self.rows[d] for d in found]), minlength=self.width)
                alike = (both - toxic[i] * toxic / n_toxic - clean[i] * clean / n_clean) / (spread[i] * spread)
                summed[i] = max(1.0, np.clip(alike[alike > 0.1], 0, 1).sum())
        return summed


def label_model(votes: np.ndarray | VoteTable, labels: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Posterior probability that each document is toxic, by expectation maximisation.

    Each voter has its own rate of speaking up in toxic and in clean documents.
    A voter's evidence is divided by its summed correlation with the others
    within the classes, so voters that repeat each other count about once. A
    silent voter is no evidence: most know one rare word, and the silence of
    thousands would outweigh the one that speaks up.
    """
    if isinstance(votes, np.ndarray):
        votes = VoteTable([np.flatnonzero(v) for v in votes], votes.shape[1])
    labels = labels.astype(float)
    weight = 1 / votes.repeats(labels)
    posterior, trust = 0.05 + 0.9 * labels, 0.95
    for _ in range(rounds):
        toxic, clean = posterior.sum(), (1 - posterior).sum()
        share = np.clip(toxic / len(labels), 0.01, 0.99)
        loud = (votes.by_voter(posterior) + 0.1) / (toxic + 1)
        false = (votes.by_voter(1 - posterior) + 0.1) / (clean + 1)
        evidence = votes.by_document(weight * np.log(loud / false))
        evidence += np.log(share / (1 - share)) + (2 * labels - 1) * np.log(trust / (1 - trust))
        posterior = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
        trust = np.clip(np.where(labels == 1, posterior, 1 - posterior).mean(), 0.8, 0.99)
    return posterior


def fit_linear(votes: VoteTable, target: np.ndarray, ridge: float = 0.3, rounds: int = 30) -> np.ndarray:
    """Logistic regression weights, intercept last, for soft targets, by Newton's method with conjugate gradients."""
    penalty = np.append(np.full(votes.width, ridge), 1e-3)
    weights = np.zeros(votes.width + 1)

    def back(of_docs: np.ndarray) -> np.ndarray:
        return np.append(votes.by_voter(of_docs), of_docs.sum())

    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(votes.by_document(weights[:-1]) + weights[-1], -30, 30)))
        curve = p * (1 - p)
        diagonal = back(curve) + penalty
        left = back(target - p) - penalty * weights
        step, ahead, enough = np.zeros_like(weights), left / diagonal, 1e-12 * (left @ (left / diagonal))
        size = left @ ahead
        for _ in range(500):
            if size <= enough:
                break
            bent = back(curve * (votes.by_document(ahead[:-1]) + ahead[-1])) + penalty * ahead
            length = size / (ahead @ bent)
            step += length * ahead
            left = left - length * bent
            size, before = left @ (left / diagonal), size
            ahead = left / diagonal + size / before * ahead
        weights += step * min(1.0, 4 / (np.abs(step).max() + 1e-9))
        if np.abs(step).max() < 1e-4:
            break
    return weights


@dataclass(frozen=True)
class ToxicityModel:
    voters: list[Voter]
    weights: np.ndarray

    def scorer(self):
        votes = Votes(self.voters)
        return lambda text: float(1 / (1 + np.exp(-np.clip(votes(text) @ self.weights[:-1] + self.weights[-1], -30, 30))))


def _telling(toxic: int, clean: int) -> Column:
    """Whether a pattern speaks up far more often in toxic documents, given how many documents of each label there are."""
    rate, false = (F.col("toxic") + 0.1) / (toxic + 1), (F.col("clean") + 0.1) / (clean + 1)
    spread = F.sqrt(1 / (F.col("toxic") + 0.1) + 1 / (F.col("clean") + 0.5))
    return (F.col("toxic") >= 3) & (rate > 4 * false) & (F.log(rate / false) > 2 * spread)


def fit_toxicity(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> ToxicityModel:
    """Fit on the documents that ``labels`` (doc_id, toxic) marks with 0 or 1; other marks are ignored.

    At most ``labelled_rows`` documents of each label are used, chosen by a hash
    of their id. Without any label the lexicon alone decides.
    """
    lexicon = [(word, 1) for word in LEXICON]
    chosen = None
    for mark in (1, 0):
        part = labels.where(F.col("toxic") == mark).select("doc_id", F.col("toxic").cast("int").alias("mark")).orderBy(
            F.xxhash64("doc_id"), "doc_id").limit(labelled_rows)
        chosen = part if chosen is None else chosen.unionByName(part)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "mark")

    total = {r["mark"]: r["count"] for r in sample.groupBy("mark").count().collect()}

    def table(counts: tuple[Counter, Counter]) -> pd.DataFrame:
        keys = list(counts[0].keys() | counts[1].keys())
        return pd.DataFrame({"pattern": [p for p, _ in keys], "times": [t for _, t in keys],
                             "toxic": [counts[1][k] for k in keys], "clean": [counts[0][k] for k in keys]})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = (Counter(), Counter())
        for pdf in batches:
            for text, mark in zip(pdf["text"], pdf["mark"], strict=True):
                found = found_patterns(text)
                counts[mark].update((p, t) for p, m in found.items() for t in TIMES if m >= t)
                if len(counts[0]) + len(counts[1]) > REMEMBERED_WORDS:
                    yield table(counts)
                    counts = (Counter(), Counter())
        if counts[0] or counts[1]:
            yield table(counts)

    found = sample.mapInPandas(count, "pattern string, times int, toxic long, clean long").groupBy("pattern", "times").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    telling = found.where(_telling(total.get(1, 0), total.get(0, 0))).select("pattern", "times").collect()
    voters = list(dict.fromkeys([*sorted(map(tuple, telling)), *lexicon]))
    if len(total) < 2:
        return ToxicityModel(voters, np.array([3.0] * len(voters) + [0.0, -2.0]))

    def vote(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        votes = Votes(voters)
        for pdf in batches:
            yield pd.DataFrame({"mark": pdf["mark"], "votes": [np.flatnonzero(votes(t)).astype(np.int32).tobytes() for t in pdf["text"]]})

    seen = sample.mapInPandas(vote, "mark int, votes binary").toPandas().sort_values(["mark", "votes"])
    table = VoteTable([np.frombuffer(v, np.int32) for v in seen["votes"]], len(voters) + 1)
    return ToxicityModel(voters, fit_linear(table, label_model(table, seen["mark"].to_numpy())))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for every row; a null or empty text gets the score of a text in which no voter speaks up."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = model.scorer()
        for pdf in batches:
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "score": [scorer(t) for t in pdf["text"]]})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(score, f"doc_id {kind}, score double")


def with_toxicity(docs: DataFrame, model: ToxicityModel, to: str) -> DataFrame:
    """``docs`` with the score of ``score_toxicity`` as column ``to``, without a join."""

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = model.scorer()
        for texts in batches:
            yield pd.Series([scorer(t) for t in texts], dtype=float)

    return docs.withColumn(to, F.pandas_udf(score, "double")("text"))


def held_out(doc_id="doc_id"):
    """Whether a document's label is kept for judging the scores: a third of all ids, by their checksum."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1
