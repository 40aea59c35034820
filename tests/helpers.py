"""Small-table helpers for tests: write pandas frames as input tables of a fresh folder."""

from __future__ import annotations

import os
import tempfile

import pandas as pd


def table_dir(**tables: pd.DataFrame) -> str:
    """A fresh folder holding ``<name>.parquet`` for each frame."""
    folder = tempfile.mkdtemp(prefix="quarry-tables-")
    for name, frame in tables.items():
        frame.to_parquet(
            os.path.join(folder, f"{name}.parquet"), index=False, coerce_timestamps="us", allow_truncated_timestamps=True
        )
    return folder


def rows(df, *cols):
    """Collected rows as sorted tuples (columns in the given order)."""
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
