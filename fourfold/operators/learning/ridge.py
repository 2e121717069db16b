"""L2-regularized logistic regression, fitted to a guaranteed tolerance.

The solver is L-BFGS with its history stored as columns of the weight table. Only inner products of
those columns are collected, as in Chen et al., "Large-scale L-BFGS using MapReduce" (2014).
Preconditioning with the Hessian diagonal keeps the number of passes stable as rare features are
added. MLlib scales by variance alone, which makes their penalty increasingly ill-conditioned.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from fourfold.operators.learning.blocks import ExampleBlocks, pinned_blocks
from fourfold.operators.learning.examples import ENTRY_LISTS, entries, feature_support
from fourfold.plans.lineage import Snapshot, checkpoint

HISTORY_SIZE = 6
MAX_PASSES = 500

# Co-occurring features are updated simultaneously, so a full-size first step would overshoot.
_INITIAL_STEP_SIZE = 0.1
_BACKTRACK_FACTOR = 0.25


def fit_ridge(
    examples: DataFrame, penalty: float, tolerance: float = 0.01
) -> DataFrame:
    """Minimize mean loss + `penalty` * sum(weight ** 2) and return (feature, n_examples, weight).

    The objective is (2 * penalty)-strongly convex, so the optimality gap is at most
    |gradient|^2 / (4 * penalty). Fitting stops once this bounds the relative gap by `tolerance`.
    """
    examples = examples.select("example_id", "label", *ENTRY_LISTS)
    n_examples = examples.count()
    with pinned_blocks(examples, "example_id") as blocks:
        initial_state = checkpoint(
            feature_support(blocks.examples).withColumn("weight", lit(0.0))
        )
        if not initial_state.rows:
            return initial_state.frame
        state = _compute_derivatives(
            blocks, n_examples, penalty, initial_state, n_pairs=0
        )
        step_size = _INITIAL_STEP_SIZE
        for _ in range(MAX_PASSES):
            objective, gap_bound = state.totals["objective"], state.totals["slope"] / (
                4 * penalty
            )
            if gap_bound <= tolerance * (objective - gap_bound):
                return state.frame.select("feature", "n_examples", "weight")
            candidate = _compute_derivatives(
                blocks, n_examples, penalty, *_take_quasi_newton_step(state, step_size)
            )
            if candidate.totals["objective"] < objective:
                state, step_size = candidate, 1.0
            else:
                step_size *= _BACKTRACK_FACTOR
    raise RuntimeError(f"the ridge fit did not converge in {MAX_PASSES} passes")


def _compute_derivatives(
    blocks: ExampleBlocks,
    n_examples: int,
    penalty: float,
    state: Snapshot,
    n_pairs: int,
) -> Snapshot:
    """Compute `gradient`, `curvature`, the objective and the L-BFGS inner products in one pass.

    History pair k is the weight change `s_k` and the gradient change `y_k`, newest first. On input,
    `y_0` holds the negated previous gradient; the current gradient is added to it here.
    """
    model = Snapshot(state.frame.select("feature", "weight"), state.rows)
    loss_sql = "greatest(-label * margin, 0D) + log1p(exp(-abs(margin)))"
    feature_sums = (
        entries(blocks.with_margins(model))
        .selectExpr("*", "1 / (1 + exp(label * margin)) AS miss")
        .groupBy("feature")
        .agg(
            expr(f"sum(-label * miss * value) / {n_examples}D AS pull"),
            expr(f"sum(miss * (1 - miss) * value * value) / {n_examples}D AS bend"),
            expr(f"sum(if(entry_no = 0, {loss_sql}, 0D)) / {n_examples}D AS loss"),
        )
    )
    derivatives = feature_sums.join(
        state.frame.hint("shuffle_hash"), "feature", "left"
    ).selectExpr(
        "* EXCEPT (pull, bend)",
        f"pull + {2 * penalty}D * weight AS gradient",
        f"bend + {2 * penalty}D AS curvature",
    )
    if n_pairs:
        derivatives = derivatives.withColumn("y_0", expr("y_0 + gradient"))

    pair_indices = range(n_pairs)
    lower_indices = list(zip(*np.tril_indices(n_pairs), strict=True))
    snapshot = checkpoint(
        derivatives,
        objective=f"sum(loss) + {penalty}D * sum(weight * weight)",
        slope="sum(gradient * gradient)",
        s_y=_sum_array_sql([f"s_{i} * y_{j}" for i, j in lower_indices]),
        y_y=_sum_array_sql([f"y_{i} * y_{j} / curvature" for i, j in lower_indices]),
        s_g=_sum_array_sql([f"s_{i} * gradient" for i in pair_indices]),
        y_g=_sum_array_sql([f"y_{i} * gradient / curvature" for i in pair_indices]),
    )
    return Snapshot(
        snapshot.frame.filter("feature IS NOT NULL"), state.rows, snapshot.totals
    )


def _take_quasi_newton_step(state: Snapshot, step_size: float) -> tuple[Snapshot, int]:
    """Step along the quasi-Newton direction and return the new state and its number of history pairs."""
    n_pairs = len(state.totals["s_g"])
    s_y, y_y = np.zeros((2, n_pairs, n_pairs))
    lower_indices = np.tril_indices(n_pairs)
    s_y[lower_indices] = state.totals["s_y"]
    y_y[lower_indices] = y_y.T[lower_indices] = state.totals["y_y"]
    # The L-BFGS two-loop recursion is equivalent to two triangular solves over the inner products.
    alpha = np.linalg.solve(s_y, state.totals["s_g"])
    beta = np.linalg.solve(
        s_y.T, np.diag(s_y) * alpha + y_y @ alpha - state.totals["y_g"]
    )
    direction = f"(gradient - {_linear_combination_sql('y', alpha)}) / curvature + {_linear_combination_sql('s', beta)}"
    retained_pairs = range(min(n_pairs, HISTORY_SIZE - 1))
    updated = state.frame.selectExpr(
        "feature",
        "n_examples",
        f"weight - {step_size}D * ({direction}) AS weight",
        f"-{step_size}D * ({direction}) AS s_0",
        "-gradient AS y_0",
        *(
            f"{prefix}_{k} AS {prefix}_{k + 1}"
            for k in retained_pairs
            for prefix in "sy"
        ),
    )
    return Snapshot(updated, state.rows), len(retained_pairs) + 1


def _sum_array_sql(terms: Sequence[str]) -> str:
    return "array(" + ", ".join(f"sum({term})" for term in terms) + ")"


def _linear_combination_sql(prefix: str, coefficients: np.ndarray) -> str:
    terms = [
        f"{coefficient}D * {prefix}_{k}"
        for k, coefficient in enumerate(coefficients.tolist())
    ]
    return "(" + " + ".join(["0D", *terms]) + ")"
