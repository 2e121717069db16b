"""Pure-Python reference implementation of logistic regression for validating the Spark jobs."""

import math
from collections import defaultdict, namedtuple

from tests.support import record_files
from tests.support.checks import read_stored_rows

Example = namedtuple("Example", "shard order label entries logged_at")


def is_valid(label, indices, values):
    return (
        label in (-1, 1)
        and indices is not None
        and values is not None
        and len(indices) == len(values)
        and all(index is not None and 0 <= index <= 33_762_577 for index in indices)
        and all(value is not None and math.isfinite(value) for value in values)
    )


def table_examples(data_dir):
    """Return the valid examples from the `sparse_examples` table, sorted by shard and example ID."""
    return sorted(
        Example(
            row["shard"],
            row["example_id"],
            row["label"],
            list(zip(row["feat_index"], row["feat_value"], strict=True)),
            row["logged_at"],
        )
        for row in read_stored_rows(data_dir, "sparse_examples")
        if is_valid(row["label"], row["feat_index"], row["feat_value"])
    )


def file_examples(data_dir):
    """Return the valid examples from the record files, sorted by shard, file ID and record position."""
    return sorted(
        Example(
            file["shard"],
            (file["file_id"], position),
            label,
            list(zip(*feature_arrays, strict=True)),
            None,
        )
        for file in read_stored_rows(data_dir, "example_files")
        for position, (_, label, *feature_arrays) in enumerate(
            record_files.read(file["content"])[0]
        )
        if is_valid(label, *feature_arrays)
    )


def read_stored_weights(data_dir):
    rows = read_stored_rows(data_dir, "model_weights")
    return {
        r["feature"]: r["weight"]
        for r in rows
        if r["weight"] is not None and math.isfinite(r["weight"])
    }


def training(examples):
    return [example for example in examples if 0 <= example.shard <= 21]


def holdout(examples):
    return [example for example in examples if example.shard == 22]


def group_by_worker(examples):
    worker_queues = defaultdict(list)
    for example in training(examples):
        worker_queues[example.shard // 5].append(example)
    return list(worker_queues.values())


def one_pass_batch_size(worker_queues, n_steps):
    return math.ceil(max(map(len, worker_queues), default=1) / n_steps)


def take_cyclic(queue, start, count):
    return [queue[position % len(queue)] for position in range(start, start + count)]


def margin(example, weights):
    return sum(weights.get(feature, 1.0) * value for feature, value in example.entries)


def count_errors(examples, weights):
    return sum(example.label * margin(example, weights) <= 0 for example in examples)


def apply_sgd_step(weights, examples, rate):
    """Apply one mini-batch SGD step to `weights` in place, scoring all `examples` before any update."""
    signed_margins = [example.label * margin(example, weights) for example in examples]
    for example, signed_margin in zip(examples, signed_margins, strict=True):
        update_scale = rate * example.label / (1 + math.exp(min(signed_margin, 700)))
        for feature, value in example.entries:
            weights[feature] = weights.get(feature, 1.0) + update_scale * value


def run_sync_sgd(examples, iterations, batch_size, rate, full_every=10):
    """Train with synchronous SGD and return (final weights, learning curve)."""
    weights = {}
    learning_curve = []
    test_examples = holdout(examples)
    eval_offset = 0
    for iteration in range(iterations):
        batch = [
            e
            for queue in group_by_worker(examples)
            for e in take_cyclic(queue, iteration * batch_size, batch_size)
        ]
        apply_sgd_step(weights, batch, rate)
        if not test_examples:
            continue
        eval_type, eval_examples = "full", test_examples
        if (iteration + 1) % full_every:
            eval_type = "small"
            eval_examples = take_cyclic(test_examples, eval_offset, 10_000)
            eval_offset += 10_000
        n_errors = count_errors(eval_examples, weights)
        learning_curve.append(
            (
                iteration + 1,
                eval_type,
                len(eval_examples),
                n_errors,
                100 * n_errors / len(eval_examples),
            )
        )
    return weights, learning_curve
