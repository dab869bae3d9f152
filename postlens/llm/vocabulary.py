"""Pieces and scores of a SentencePiece model file."""

from __future__ import annotations

import math
import os
from dataclasses import dataclass

MARK = "▁"


@dataclass(frozen=True)
class Vocabulary:
    """Ordinary pieces with id and score, the ids of the 256 byte pieces, and the unknown piece's id and score."""

    pieces: dict[str, tuple[int, float]]
    byte_ids: tuple[int, ...]
    unknown: int
    unknown_score: float
    size: int


def load_vocabulary(path: str | None = None) -> Vocabulary:
    """Read ``path``, by default ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names.

    The file is read once, by the caller's process; tasks get its pieces. Files
    trained by pair merging hold ranks (0, -1, -2, ...) for scores; these become
    log probabilities by Zipf's law, p = 1 / (rank * (ln(pieces) + 0.5772)).
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(
        model_file=path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces, data = {}, {}
    for i in range(model.get_piece_size()):
        piece = model.id_to_piece(i)
        if model.is_byte(i):
            data[int(piece[3:5], 16)] = i
        elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
            pieces[piece] = (i, model.get_score(i))
    if all(score.is_integer() for _, score in pieces.values()):
        sum_ = math.log(len(pieces)) + 0.5772
        pieces = {p: (i, -math.log((1 - score) * sum_)) for p, (i, score) in pieces.items()}
    lowest = min(score for _, score in pieces.values())
    return Vocabulary(pieces, tuple(data[b] for b in range(256)) if len(data) == 256 else (), model.unk_id(),
                      lowest - 10.0, model.get_piece_size())
