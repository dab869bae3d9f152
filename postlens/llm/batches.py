"""Group-wise work on sorted partitions, many small groups to a batch."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd


def whole_groups(batches: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Batches that hold whole groups only, with the row numbers at which groups start and the end.

    The input must be sorted by ``keys``. A group that a batch cuts waits for
    its rest, so memory is needed for a batch and the largest group.
    """

    def starts(pdf: pd.DataFrame) -> np.ndarray:
        changed = np.zeros(len(pdf) - 1, dtype=bool)
        for key in keys:
            values = pdf[key].to_numpy()
            changed |= values[1:] != values[:-1]
        return np.concatenate([[0], np.flatnonzero(changed) + 1, [len(pdf)]])

    held: list[pd.DataFrame] = []
    for pdf in batches:
        if not len(pdf):
            continue
        if held and all(held[-1][k].iloc[-1] == pdf[k].iloc[-1] for k in keys):
            held.append(pdf)
            continue
        pdf = pd.concat([*held, pdf], ignore_index=True) if held else pdf.reset_index(drop=True)
        bounds = starts(pdf)
        held = [pdf.iloc[bounds[-2] :]]
        if len(bounds) > 2:
            yield pdf.iloc[: bounds[-2]], bounds[:-1]
    if held:
        pdf = pd.concat(held, ignore_index=True)
        yield pdf, starts(pdf)
