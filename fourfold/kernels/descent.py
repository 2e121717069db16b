"""Sequential SGD for logistic regression, the part of training that cannot be expressed as a join."""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Guards against overflow in exp. Above this value the update is effectively zero anyway.
MAX_EXPONENT = 700.0


def descend_in_order(
    batches: Iterable[pa.RecordBatch], rate: float
) -> Iterator[pa.RecordBatch]:
    """Run SGD over (lane, iteration, label, margin, feat_index, feat_value) rows, one worker (lane) at a time.

    Yields partial sums (iteration, feature, delta, n_lanes). Each worker adds 1 to a feature's
    `n_lanes` the first time it sees that feature.
    """
    current_worker_id = replica = None
    for batch in batches:
        worker_ids = batch["lane"].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(worker_ids, prepend=-1)), len(worker_ids)]
        ):
            if worker_ids[start] != current_worker_id:
                current_worker_id = worker_ids[start]
                replica = _WorkerReplica(rate)
            yield from replica.descend(batch.slice(start, end - start)).to_batches()


class _WorkerReplica:
    """A worker's weights, stored as deltas (`shifts`) from the shared weights for the sorted `features`.

    Spark precomputes each `margin` with the shared weights, so a task never needs the full model.
    """

    def __init__(self, rate: float):
        self.rate = rate
        self.features = np.empty(0, dtype=np.int64)
        self.shifts = np.empty(0)

    def descend(self, examples: pa.RecordBatch) -> pa.Table:
        indices = examples["feat_index"].flatten().to_numpy()
        values = examples["feat_value"].flatten().to_numpy().astype(np.float64)
        lengths = examples["feat_index"].value_lengths().to_numpy()
        is_first = self._admit(indices)
        slots = np.searchsorted(self.features, indices)
        weight_deltas = self.shifts
        update_scales = []
        labels, margins = (
            examples[name].to_numpy().tolist() for name in ("label", "margin")
        )
        for (start, end), label, margin in zip(
            pairwise([0, *np.cumsum(lengths).tolist()]), labels, margins
        ):
            row_slots = slots[start:end]
            row_values = values[start:end]
            exponent = label * (margin + weight_deltas[row_slots].dot(row_values))
            update_scales.append(
                self.rate * label / (1 + math.exp(exponent))
                if exponent <= MAX_EXPONENT
                else 0.0
            )
            np.add.at(weight_deltas, row_slots, update_scales[-1] * row_values)

        names = ["iteration", "feature", "delta", "n_lanes"]
        iterations = np.repeat(examples["iteration"].to_numpy(), lengths)
        updates = pa.table(
            [iterations, indices, np.repeat(update_scales, lengths) * values, is_first],
            names=names,
        )
        sums = updates.group_by(names[:2], use_threads=False).aggregate(
            [(name, "sum") for name in names[2:]]
        )
        return sums.rename_columns(names)

    def _admit(self, indices: np.ndarray) -> np.ndarray:
        """Allocate slots for unseen features and return a 0/1 mask of their first occurrences."""
        unique_features, first_occurrence = np.unique(indices, return_index=True)
        positions = np.searchsorted(self.features, unique_features)
        is_new = positions == np.searchsorted(
            self.features, unique_features, side="right"
        )
        self.features = np.insert(
            self.features, positions[is_new], unique_features[is_new]
        )
        self.shifts = np.insert(self.shifts, positions[is_new], 0.0)
        return np.bincount(first_occurrence[is_new], minlength=len(indices))
