"""Encode whole texts into SentencePiece ids by best total piece score, and decode them.

No piece continues past the end of a word, so the best segmentation of a text
is that of its marked words (a word with the space marks before it), one after
the other. Each batch's distinct new words are sorted, which is a depth-first
walk of their trie: the Viterbi scores of a word's prefix stay on a stack and
serve every following word that shares it.

Scores are a unigram model's log probabilities; see ``vocabulary`` for files
trained otherwise, whose ids then differ from those of pair merging. Characters without a piece become their UTF-8 byte pieces, or the
unknown piece where the vocabulary has none.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import chain, islice
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.vocabulary import MARK, Vocabulary
from postlens.llm.words import chunks

_MARKED = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
REMEMBERED_WORDS = 200_000
REMEMBERED_LENGTH = 100


def marked_words(text: str | None) -> list[str]:
    """The words of a text with the marks of the spaces before them; an extra space goes in front, as in the model."""
    return _MARKED.findall(MARK + text.replace(" ", MARK)) if text else []


def packed(*ids: int) -> bytes:
    return np.array(ids, dtype=np.int32).tobytes()


class PieceTrie:
    """The vocabulary's pieces as a trie; ``encode`` walks it along sorted words."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.root: dict = {}
        for piece, found in vocabulary.pieces.items():
            node = self.root
            for char in piece:
                node = node.setdefault(char, {})
            node[""] = packed(found[0]), found[1], len(piece)

    def unknown_piece(self, char: str) -> tuple[bytes, float, int]:
        data = self.vocabulary.byte_ids
        ids = packed(*(data[b] for b in char.encode()) if data else (self.vocabulary.unknown,))
        return ids, self.vocabulary.unknown_score, 1

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, bytes]]:
        """Each word in sorted order with its piece ids as 32-bit numbers. On equal scores the longer last piece wins.

        ``last`` holds the last piece (ids, score, length) of each prefix of the
        current word, from which the ids are read backwards at the word's end.
        ``going`` holds the pieces that go on beyond a prefix: the score before
        the piece, and its node in the trie. It is kept only for prefixes that
        the next word shares, so memory grows with a word's length, not its square.
        """
        root, unknown, unknown_piece = self.root, self.vocabulary.unknown_score, cache(self.unknown_piece)
        words = sorted(words)
        last, going, shared = [(b"", 0.0, 0)], [[(0.0, root)]], 0
        for word, following in zip(words, chain(islice(words, 1, None), [""])):
            common = 0
            for a, b in zip(word, following):
                if a != b:
                    break
                common += 1
            on = going[shared]
            for end, char in enumerate(word[shared:], shared + 1):
                before, on, best, found = on, [], -inf, None
                for score, node in before:
                    if char in node:
                        node = node[char]
                        on.append((score, node))
                        if "" in node:
                            piece = node[""]
                            if score + piece[1] > best:
                                best, found = score + piece[1], piece
                score = before[-1][0] + unknown
                if score > best and "" not in root.get(char, ()):
                    best, found = score, unknown_piece(char)
                on.append((best, root))
                last.append(found)
                if end <= common:
                    going.append(on)
            ids, end = [], len(word)
            while end:
                piece = last[end]
                ids.append(piece[0])
                end -= piece[2]
            yield word, b"".join(reversed(ids))
            del last[common + 1 :], going[common + 1 :]
            shared = common


def encode_texts(texts: list[str | None], trie: PieceTrie, known: dict[str, bytes]) -> pa.ListArray:
    """Piece ids of each text. ``known`` keeps words between calls, but no long ones, and is emptied when it grows too large."""
    split = [marked_words(t) for t in texts]
    new = set(chain.from_iterable(split)).difference(known)
    if len(known) + len(new) > REMEMBERED_WORDS:
        known.clear()
        new = set(chain.from_iterable(split))
    known.update(trie.encode(new))
    encoded = [b"".join(map(known.__getitem__, words)) for words in split]
    for word in new:
        if len(word) > REMEMBERED_LENGTH:
            del known[word]
    offsets = np.concatenate([[0], np.cumsum([len(e) // 4 for e in encoded])])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(encoded), dtype=np.int32)))


def decoder(vocabulary: Vocabulary):
    """A function from piece ids to text. Control pieces vanish; bytes that are no UTF-8 become U+FFFD."""
    table = np.full(vocabulary.size, b"", dtype=object)
    for piece, (i, _) in vocabulary.pieces.items():
        table[i] = piece.encode()
    for byte, i in enumerate(vocabulary.byte_ids):
        table[i] = bytes([byte])
    table[vocabulary.unknown] = " ⁇ ".encode()
    return lambda ids: b"".join(table[ids]).decode(errors="replace").replace(MARK, " ")[1:]


def encode_documents(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", to: str = "piece_ids") -> DataFrame:
    """``docs`` with the array column ``to`` (it replaces one of that name). Null and empty texts have no pieces."""
    kept = [c for c in docs.columns if c != to]
    schema = docs.select(*kept).withColumn(to, F.lit(None).cast("array<int>")).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, known = PieceTrie(vocabulary), {}
        for batch in batches:
            texts = batch.column(kept.index(text)).to_pylist()
            for start, end in chunks(np.array([len(t or "") for t in texts], dtype=np.int64), 1_000_000):
                ids = encode_texts(texts[start:end], trie, known)
                yield pa.RecordBatch.from_arrays([*batch.slice(start, end - start).columns, ids], [*kept, to])

    return docs.select(*kept).mapInArrow(encode, schema)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary, ids: str = "piece_ids", to: str = "decoded") -> DataFrame:
    """``encoded`` with the text of its pieces in ``to``. Null ids give null; U+2581 in an input comes back as a space."""
    kept = [c for c in encoded.columns if c != to]
    schema = encoded.select(*kept).withColumn(to, F.lit(None).cast("string")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_of = decoder(vocabulary)
        for batch in batches:
            column = batch.column(kept.index(ids))
            lengths = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            for start, end in chunks(lengths, 1_000_000):
                part = batch.slice(start, end - start)
                rows = part.column(kept.index(ids))
                texts = [text_of(r.values.to_numpy()) if r.is_valid else None for r in rows]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*kept, to])

    return encoded.select(*kept).mapInArrow(decode, schema)
