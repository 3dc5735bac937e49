"""Batches of table columns cut into slices, so that a task holds few large results at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd

IMAGES = 64  # images whose pixels a task holds at a time


def slices(batches: Iterator[tuple[pd.Series, ...]], rows: int = IMAGES) -> Iterator[tuple[pd.Series, ...]]:
    """The columns of every batch, at most ``rows`` rows at a time."""
    for columns in batches:
        for start in range(0, len(columns[0]), rows):
            yield tuple(column.iloc[start:start + rows].reset_index(drop=True) for column in columns)
