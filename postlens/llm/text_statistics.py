"""Counts that describe the quality of whole texts: words, lines, symbols and repetition.

A word is a run of characters other than space, tab, line feed, vertical tab,
form feed and carriage return. Texts are counted in one pass, a few million
characters at a time, so that long texts do not add up in memory.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from postlens.llm.words import chunks

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_distinct_words", "n_top_word",
          "n_capital_words", "n_marks")
WINDOW = 8
_SPACES = " \t\n\v\f\r"
_SYMBOLS = re.compile(r"[#*$%&|<>]")


def repeated_words(codes: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """For each word, whether it lies in a window of WINDOW words that occurs twice or more in its text.

    ``codes`` numbers the words of all texts one after the other, equal words
    alike; ``texts`` has each word's text, in ascending order. Windows are
    numbered exactly, from those of half their width.
    """
    names, width = codes.astype(np.int64), 1
    while width < WINDOW and len(names) > width:
        names = np.unique(names[:-width] * (int(names.max()) + 1) + names[width:], return_inverse=True)[1]
        width *= 2
    covered = np.zeros(len(codes) + 1, dtype=np.int64)
    if width == WINDOW:
        whole = np.flatnonzero(texts[: len(names)] == texts[WINDOW - 1 :])
        _, group, n = np.unique(names[whole] * (int(texts[-1]) + 1) + texts[whole], return_inverse=True, return_counts=True)
        found = whole[n[group] > 1]
        covered[found] += 1
        covered[found + WINDOW] -= 1
    return covered[:-1].cumsum() > 0


def count_texts(texts: list[str]) -> pd.DataFrame:
    """A row of COUNTS for each text."""
    split = [t.encode().split() for t in texts]
    lengths = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
    flat = np.empty(int(lengths.sum()), dtype=object)
    flat[:] = [w for words in split for w in words]
    codes = pd.factorize(flat)[0]
    of = np.repeat(np.arange(len(texts)), lengths)
    lines = [[line for line in t.split("\n") if line.strip(_SPACES)] for t in texts]
    used, times = np.unique(of * (len(flat) + 1) + codes, return_counts=True)
    top = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(top, used // (len(flat) + 1), times)
    return pd.DataFrame({
        "n_words": lengths,
        "word_chars": [len(t) - sum(map(t.count, _SPACES)) for t in texts],
        "n_symbols": [len(_SYMBOLS.findall(t)) for t in texts],
        "n_lines": [len(found) for found in lines],
        "n_dup_lines": [len(found) - len(set(found)) for found in lines],
        "n_repeat_words": np.bincount(of, repeated_words(codes, of), len(texts)).astype(np.int64),
        "n_distinct_words": np.bincount(used // (len(flat) + 1), minlength=len(texts)),
        "n_top_word": top,
        "n_capital_words": [sum(map(bytes.isupper, words)) for words in split],
        "n_marks": [t.count("!") + t.count("?") for t in texts],
    })


def text_statistics(docs: DataFrame) -> DataFrame:
    """(doc_id, *COUNTS) for every row; a null text counts as an empty one.

    n_lines and n_dup_lines count lines that hold a word; a line is a duplicate
    if an earlier one is equal to it. n_repeat_words counts the words in
    windows of eight words that occur twice or more in the text, first ones
    included. n_top_word is how often the most frequent word occurs.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            texts = pdf["text"].fillna("")
            for start, end in chunks(texts.str.len().to_numpy(dtype=np.int64)):
                counted = count_texts(texts.iloc[start:end].tolist())
                counted.insert(0, "doc_id", pdf["doc_id"].iloc[start:end].to_numpy())
                yield counted

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(count, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS))
