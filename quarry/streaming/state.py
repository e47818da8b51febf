"""Custom keyed state carried across micro-batches.

``fold_state`` applies a caller's fold ``(key, new row frames, old state) ->
(new state, output rows)`` to each key's rows of every micro-batch, with the
state kept by Spark's state store (checkpointed with the query, restored
after a restart).  Built on ``applyInPandasWithState``: rows of one key
arrive as an iterator of pandas frames, so per-key Python runs on batches,
never per row, and a fold that streams over the frames never holds all of a
busy key's rows at once.  Built-in
aggregates (``groupBy().count()`` in update mode) remain the first choice;
this is for state they cannot express.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout


def fold_state(
    stream: DataFrame,
    keys: Sequence[str],
    fold: Callable[[tuple, Iterator[pd.DataFrame], tuple | None], tuple[tuple, pd.DataFrame]],
    state_schema: str,
    output_schema: str,
    mode: str = "update",
) -> DataFrame:
    """Fold each key's new rows into its state and emit the fold's output."""

    def run(key: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        old = state.get if state.exists else None
        new_state, out = fold(key, frames, old)
        state.update(new_state)
        yield out

    return stream.groupBy(*keys).applyInPandasWithState(
        run, output_schema, state_schema, mode, GroupStateTimeout.NoTimeout)


def count_fold(key: tuple, frames: Iterator[pd.DataFrame], old: tuple | None) -> tuple[tuple, pd.DataFrame]:
    """Running count per key: the fold behind all-time status counts."""
    total = (old[0] if old else 0) + sum(len(f) for f in frames)
    return (total,), pd.DataFrame({"key": [key[0]], "requests": [total]})
