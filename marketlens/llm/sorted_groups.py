"""Groups of neighbouring rows in a sorted stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def whole_groups(batches: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[list[np.ndarray]]:
    """The columns of the stream in parts that never cut a group.

    A group is a run of rows that are equal in the first ``n_keys`` columns. The
    columns are numbers without nulls.
    """
    held: list[list[np.ndarray]] = []
    for batch in batches:
        columns = [column.to_numpy() for column in batch.columns]
        if not len(columns[0]):
            continue
        changed = np.zeros(len(columns[0]), bool)
        for key, column in enumerate(columns[:n_keys]):
            changed[1:] |= column[1:] != column[:-1]
            changed[0] |= bool(held) and held[-1][key][-1] != column[0]
        at = np.flatnonzero(changed)
        if len(at):
            held.append([column[:at[-1]] for column in columns])
            yield [np.concatenate(parts) for parts in zip(*held, strict=True)]
            held = [[column[at[-1]:] for column in columns]]
        else:
            held.append(columns)
    if held:
        yield [np.concatenate(parts) for parts in zip(*held, strict=True)]
