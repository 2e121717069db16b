"""Streaming state for matching matrix block (i, j) with block (j, i)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql.streaming.state import GroupState

# Block row index and serialized cells of the buffered block. Both are null once the pair is complete.
PAIR_STATE_SCHEMA = "waiting_bi bigint, cells binary"


def match_transpose_blocks(
    pair: tuple[int, int],
    batches: Iterable[pd.DataFrame],
    state: GroupState,
    block_size: int,
) -> Iterator[pd.DataFrame]:
    """Buffer a pair's incoming (bi, cells) blocks and emit its contribution once the pair is complete."""
    if state.exists and state.get[0] is None:
        return
    by_row = {state.get[0]: np.frombuffer(state.get[1])} if state.exists else {}
    for batch in batches:
        by_row = dict(zip(batch["bi"].tolist(), batch["cells"])) | by_row
    if all(bi in by_row for bi in pair):
        upper, lower = (by_row[bi].reshape(block_size, block_size) for bi in pair)
        state.update((None, None))
        yield pd.DataFrame(
            {
                "bi": [pair[0]],
                "bj": [pair[1]],
                "contribution": [len(by_row) * np.sum(upper * lower.T)],
            }
        )
    else:
        ((bi, cells),) = by_row.items()
        state.update((bi, cells.tobytes()))
