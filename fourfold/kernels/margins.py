"""Sparse dot products of one block of examples with the weights that Spark has routed to it."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

COUNT_COLUMNS = ("iteration", "n", "n_positive", "n_errors")


class _SparseEntries:
    """Examples in compressed sparse row (CSR) layout, where `slots` index into the distinct `features`."""

    def __init__(self, examples: pa.Table):
        indices = examples["feat_index"].combine_chunks()
        encoded = indices.flatten().dictionary_encode()
        self.features = encoded.dictionary
        self.slots = encoded.indices.to_numpy().astype(np.intp)
        self.values = (
            examples["feat_value"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .astype(np.float64)
        )
        self.starts = np.concatenate(
            [[0], np.cumsum(indices.value_lengths().to_numpy())]
        )

    def slots_of(self, rows: pa.Table) -> np.ndarray:
        return pc.index_in(rows["feature"], self.features).to_numpy()

    def weights(self, rows: pa.Table, column: str, default: float = 1.0) -> np.ndarray:
        """Return one weight per slot from `rows`, using `default` for missing or null weights."""
        weights = np.full(len(self.features), default, np.float64)
        weights[self.slots_of(rows)] = rows[column].fill_null(default).to_numpy()
        return weights

    def margins(self, weights: np.ndarray, start: int, stop: int) -> np.ndarray:
        offsets = self.starts[start : stop + 1]
        entry_slice = slice(offsets[0], offsets[-1])
        has_entries = np.diff(offsets) > 0
        terms = weights.take(self.slots[entry_slice]) * self.values[entry_slice]
        margins = np.zeros(stop - start)
        margins[has_entries] = np.add.reduceat(
            terms, offsets[:-1][has_entries] - offsets[0]
        )
        return margins


def add_margins(
    examples: pa.Table, weights: pa.Table, key: str, suffixes: Sequence[str]
) -> pa.Table:
    """Append a `margin<suffix>` column for each `weight<suffix>`, summed over rows with the same `key`."""
    entries = _SparseEntries(examples)
    group_ids = (
        examples[key]
        .combine_chunks()
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
    )
    for suffix in suffixes:
        margins = entries.margins(
            entries.weights(weights, f"weight{suffix}"), 0, len(examples)
        )
        examples = examples.append_column(
            f"margin{suffix}", pa.array(np.bincount(group_ids, margins)[group_ids])
        )
    return examples


def compute_row_margins(
    examples: pa.Table, weights: pa.Table, suffixes: Sequence[str], default: float
) -> pa.Table:
    """Replace the feature columns with a per-row `margin<suffix>` for each `weight<suffix>`."""
    entries = _SparseEntries(examples)
    rows = examples.drop_columns(["feat_index", "feat_value"])
    for suffix in suffixes:
        margins = entries.margins(
            entries.weights(weights, f"weight{suffix}", default), 0, len(examples)
        )
        rows = rows.append_column(f"margin{suffix}", pa.array(margins))
    return rows


def count_errors(examples: pa.Table, history: pa.Table, holdout: range) -> pa.Table:
    """Compute partial `COUNT_COLUMNS` over consecutive holdout `examples` for each evaluation in `history`.

    Each `history` row is an initial `weight`, a logged `delta`, or an evaluation of `n_reads` from `first_read`.
    """
    counts = []
    if len(examples):
        examples = examples.sort_by("position")
        initial_weights, updates, evaluations = (
            history.filter(history[name].is_valid()).sort_by("iteration")
            for name in ("weight", "delta", "n_reads")
        )
        entries = _SparseEntries(examples)
        labels = examples["label"].to_numpy()
        weights = entries.weights(initial_weights, "weight")
        slots = entries.slots_of(updates)
        update_iterations = updates["iteration"].to_numpy()
        deltas = updates["delta"].to_numpy()
        offset = examples["position"][0].as_py() - holdout.start
        n_applied = 0
        for point in evaluations.select(
            ["iteration", "first_read", "n_reads"]
        ).to_pylist():
            n_updates = np.searchsorted(
                update_iterations, point["iteration"], side="right"
            )
            np.add.at(weights, slots[n_applied:n_updates], deltas[n_applied:n_updates])
            n_applied = n_updates
            for start, stop, repeats in _cyclic_read_ranges(
                point["first_read"], point["n_reads"], len(holdout)
            ):
                start = max(start - offset, 0)
                stop = min(stop - offset, len(labels))
                if repeats and start < stop:
                    y = labels[start:stop]
                    n_errors = np.count_nonzero(
                        np.sign(entries.margins(weights, start, stop)) != y
                    )
                    counts.append(
                        (
                            point["iteration"],
                            repeats * len(y),
                            repeats * np.sum(y == 1),
                            repeats * n_errors,
                        )
                    )
    return pa.table(
        list(np.array(counts, dtype=np.int64).reshape(-1, len(COUNT_COLUMNS)).T),
        names=list(COUNT_COLUMNS),
    )


def _cyclic_read_ranges(
    first_read: int, n_reads: int, n_rows: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (start, stop, repeats) for cyclic reads over `n_rows` rows: full passes, then the remainder."""
    start, (n_passes, remainder) = first_read % n_rows, divmod(n_reads, n_rows)
    yield 0, n_rows, n_passes
    yield start, min(start + remainder, n_rows), 1
    yield 0, start + remainder - n_rows, 1
