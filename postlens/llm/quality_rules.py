"""Keep or drop documents by a decision list that is learned from labelled ones.

Sequential covering: a rule is a conjunction of thresholds on text rates. It is
grown on two thirds of the labelled rows, one threshold at a time, by
information gain, and pruned from its end on the other third. Rows that a rule
covers are set aside before the next one is learned. The list ends with the
first rule that is not precise enough, and what no rule covers is kept.

The list is applied as one ordered conditional expression over the statistics
of the documents, and reads as such: see ``DecisionList.describe``.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postlens.llm.text_statistics import text_statistics

LABELLED_ROWS = 10_000
PRECISION = 0.9
LEAST_COVERED = 3


def rates() -> dict[str, Column]:
    """What rules test, from the columns of ``text_statistics``. A rate over nothing is 0."""

    def per(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return {
        "words": F.col("n_words").cast("double"),
        "chars_per_word": per("word_chars", "n_words"),
        "symbols_per_word": per("n_symbols", "n_words"),
        "words_per_line": per("n_words", "n_lines"),
        "duplicate_lines": per("n_dup_lines", "n_lines"),
        "repeated_words": per("n_repeat_words", "n_words"),
        "distinct_words": per("n_distinct_words", "n_words"),
        "top_word": per("n_top_word", "n_words"),
        "capital_words": per("n_capital_words", "n_words"),
        "marks_per_word": per("n_marks", "n_words"),
    }


@dataclass(frozen=True)
class Threshold:
    rate: str
    above: bool
    value: float

    def holds(self, table: pd.DataFrame) -> np.ndarray:
        values = table[self.rate].to_numpy()
        return values >= self.value if self.above else values < self.value

    def column(self) -> Column:
        rate = rates()[self.rate]
        return rate >= self.value if self.above else rate < self.value


Rule = tuple[Threshold, ...]


def covered(rule: Rule, table: pd.DataFrame) -> np.ndarray:
    return np.logical_and.reduce([np.ones(len(table), dtype=bool), *(t.holds(table) for t in rule)])


@dataclass(frozen=True)
class DecisionList:
    """Rules in order; the first that covers a document drops it."""

    rules: tuple[Rule, ...]

    def keeps(self) -> Column:
        """Whether a row of ``text_statistics`` is kept."""
        verdict = F
        for rule in self.rules:
            test = rule[0].column()
            for threshold in rule[1:]:
                test = test & threshold.column()
            verdict = verdict.when(test, False)
        return verdict.otherwise(True) if self.rules else F.lit(True)

    def describe(self) -> list[str]:
        return [" and ".join(f"{t.rate} {'>=' if t.above else '<'} {t.value:g}" for t in rule) for rule in self.rules]


def _best_threshold(table: pd.DataFrame, poor: np.ndarray) -> tuple[float, Threshold | None]:
    """The threshold with the highest information gain for finding ``poor`` rows."""
    best, chosen = 1e-9, None
    before = np.log2(poor.sum() / len(poor))
    for rate in table:
        values = table[rate].to_numpy()
        order = np.argsort(values, kind="stable")
        ranked, hits = values[order], poor[order].cumsum()
        cuts = np.flatnonzero(ranked[1:] > ranked[:-1]) + 1
        if not len(cuts):
            continue
        below, n_below = hits[cuts - 1], cuts
        for above, p, n in ((False, below, n_below), (True, hits[-1] - below, len(values) - n_below)):
            gain = np.where(p > 0, p * (np.log2(np.maximum(p, 1) / n) - before), 0)
            i = int(gain.argmax())
            if gain[i] > best:
                middle = (ranked[cuts[i] - 1] + ranked[cuts[i]]) / 2
                best, chosen = float(gain[i]), Threshold(rate, above, float(middle if middle > ranked[cuts[i] - 1] else ranked[cuts[i]]))
    return best, chosen


def _grow(table: pd.DataFrame, poor: np.ndarray) -> Rule:
    rule: Rule = ()
    while poor.any() and not poor.all():
        _, threshold = _best_threshold(table, poor)
        if threshold is None:
            break
        rule = (*rule, threshold)
        inside = threshold.holds(table)
        table, poor = table[inside], poor[inside]
    return rule


def _prune(rule: Rule, table: pd.DataFrame, poor: np.ndarray) -> Rule:
    """The beginning of the rule that separates these rows best; the shortest of equals."""

    def worth(part: Rule) -> float:
        inside = covered(part, table)
        return (2 * poor[inside].sum() - inside.sum()) / max(1, inside.sum())

    return max((rule[:n] for n in range(1, len(rule) + 1)), key=lambda part: (worth(part), -len(part)))


def learn_rules(table: pd.DataFrame, poor: np.ndarray, precision: float = PRECISION, seed: int = 7) -> DecisionList:
    """Rules for the rows marked ``poor``; each is right for ``precision`` of the rows that it covers, or more."""
    rules: list[Rule] = []
    order = np.random.default_rng(seed).permutation(len(table))
    table, poor = table.iloc[order].reset_index(drop=True), poor[order]
    while poor.any() and not poor.all():
        held = np.zeros(len(poor), dtype=bool)
        for mark in (True, False):
            held[np.flatnonzero(poor == mark)[2::3]] = True
        rule = _grow(table[~held], poor[~held])
        if not rule:
            break
        if held.any():
            rule = _prune(rule, table[held], poor[held])
        inside = covered(rule, table)
        if inside.sum() < LEAST_COVERED or poor[inside].mean() < precision:
            break
        rules.append(rule)
        table, poor = table[~inside], poor[~inside]
    return DecisionList(tuple(rules))


def fit_rules(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS) -> DecisionList:
    """Learn from the documents that ``labels`` (doc_id, quality) marks 1 (good) or 0 (poor); other marks are ignored.

    At most ``labelled_rows`` documents of each label are used, chosen by a hash
    of their id. Without both labels there are no rules, and all is kept.
    """
    chosen = None
    for mark in (1, 0):
        part = labels.where(F.col("quality") == mark).select("doc_id", F.col("quality").cast("int").alias("mark")).orderBy(
            F.xxhash64("doc_id"), "doc_id").limit(labelled_rows)
        chosen = part if chosen is None else chosen.unionByName(part)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id").distinct()), "doc_id", "left_semi")
    seen = text_statistics(sample).join(F.broadcast(chosen), "doc_id").select("doc_id", "mark", *[c.alias(n) for n, c in rates().items()])
    table = seen.toPandas().sort_values(["doc_id", "mark"], ignore_index=True)
    return learn_rules(table[list(rates())], (table["mark"] == 0).to_numpy())


def judge_quality(docs: DataFrame, rules: DecisionList, least_words: int = 20, most_repeated: int = 30) -> DataFrame:
    """The statistics of every row, ``base_failed`` and ``kept``.

    Texts with fewer than ``least_words`` words, or with more than
    ``most_repeated`` per cent of their words in repeated windows, fail the base
    rules and are dropped, whatever the learned rules say; so are null and empty
    texts. Rows with one id are judged each by itself. Other columns are ignored.
    """
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    return text_statistics(docs).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & rules.keeps())
