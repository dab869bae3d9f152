"""Count the word pieces of whole texts by greedy longest match, without building the pieces.

The vocabulary's trie gets a failure link at each node: where matching goes on
when the next character does not fit. Beside the link stands the number of
pieces that are complete by then. A word is read once, character by character,
and its count is the sum of these numbers, in time linear in its length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from postlens.llm.vocabulary import MARK, Vocabulary

FIRST, NEXT = 0, 1
REMEMBERED_WORDS, REMEMBERED_LENGTH = 1_000_000, 40


class LongestMatch(dict):
    """Piece count by word (UTF-8 bytes), worked out on first use.

    ``first`` holds the pieces that begin a word, ``following`` those that
    continue one. A word with no greedy segmentation counts as one unknown piece.
    """

    def __init__(self, first: Iterable[str], following: Iterable[str]):
        super().__init__()
        step: list[dict[str, int]] = [{}, {}]
        ends = [False, False]
        for root, pieces in ((FIRST, first), (NEXT, following)):
            for piece in pieces:
                node = root
                for char in piece:
                    if char not in step[node]:
                        step[node][char] = len(step)
                        step.append({})
                        ends.append(False)
                    node = step[node][char]
                ends[node] = True
        link, popped = [-1] * len(step), [0] * len(step)
        level = [FIRST, NEXT]
        while level:
            below = []
            for parent in level:
                for char, node in step[parent].items():
                    below.append(node)
                    if ends[node]:
                        link[node], popped[node] = NEXT, 1
                        continue
                    back, count = link[parent], popped[parent]
                    while back >= 0 and char not in step[back]:
                        back, count = link[back], count + popped[back]
                    if back >= 0:
                        link[node], popped[node] = step[back][char], count
            level = below
        self.step, self.link, self.popped = step, link, popped

    def __missing__(self, word: bytes) -> int:
        count = self._count(word.decode())
        if len(word) <= REMEMBERED_LENGTH:
            self[word] = count
        return count

    def _count(self, word: str) -> int:
        step, link, popped = self.step, self.link, self.popped
        node, count = FIRST, 0
        for char in word:
            while char not in step[node]:
                count += popped[node]
                node = link[node]
                if node < 0:
                    return 1
            node = step[node][char]
        while node != NEXT:
            count += popped[node]
            node = link[node]
            if node < 0:
                return 1
        return count


def longest_match(vocabulary: Vocabulary) -> LongestMatch:
    """Pieces with a leading mark begin words; pieces without marks continue them."""
    return LongestMatch((p[1:] for p in vocabulary.pieces if p[0] == MARK and MARK not in p[1:] and len(p) > 1),
                        (p for p in vocabulary.pieces if MARK not in p))


def count_pieces(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, n_words, n_pieces) for every row; 0 and 0 for null or empty texts.

    Words are runs of characters other than ASCII white space, in their own case.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = longest_match(vocabulary)
        for pdf in batches:
            n_words, n_pieces = [], []
            for text in pdf["text"]:
                if len(counts) > REMEMBERED_WORDS:
                    counts.clear()
                words = text.encode().split() if text else []
                n_words.append(len(words))
                n_pieces.append(sum(map(counts.__getitem__, words)))
            yield pd.DataFrame({"doc_id": pdf["doc_id"], "n_words": n_words, "n_pieces": n_pieces})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(count, f"doc_id {kind}, n_words long, n_pieces long")
