"""Mix data sources according to a curriculum of target weights.

A source's *schedule* gives its weight at evenly spaced times from the start of training (0) to the
end (1), with linear interpolation in between. The schedule's integral determines the source's share
of all words, and its shape determines when they are sampled. Inverting the cumulative schedule gives
each sample of a document a *position* between 0 and 1; the mix is the samples sorted by position.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    explode,
    forall,
    get,
    greatest,
    least,
    lit,
    raise_error,
    size,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from fourfold.llm.expressions import (
    WORD_PATTERN,
    let_bind,
    count_matches,
    prefix_scan,
    text_or_empty,
)
from fourfold.llm.frames import other_columns, compute_group_prefix_sums
from fourfold.plans.joins import lookup_join
from fourfold.plans.lineage import checkpoint, materialize
from fourfold.plans.ordering import number_rows

PLAN_COLUMNS = ("size", "source_size", "target", "taken", "positions")


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign `schedules` round-robin to the sources, sorted in code point order with nulls last."""
    sources = number_rows(
        docs.select("source").distinct(), [col("source").asc_nulls_last()]
    ).all()
    schedule_array = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    return sources.select(
        "source",
        get(schedule_array, (col("position") % len(schedules)).cast("int")).alias(
            "schedule"
        ),
    )


def plan_mix(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times and at which positions each document is sampled.

    `schedules` has one row per `source`, with a `schedule` of one or more non-negative weights. A total
    of `budget` times the corpus word count is allocated to sources in proportion to mean weight. Each
    source is capped at `max_epochs` times its own word count; the excess is redistributed among the
    remaining sources in the same way.

    Replaces each row's text with its word count (`size`), its source's word count (`source_size`) and
    `target`, the `positions` of its samples, and their total word count (`taken`). Each source is
    shuffled by `seed` and repeated in that order until it is within half a document of its target.

    A null source is treated like any other. Sources without a schedule and documents without words are
    never sampled. Rows with null or duplicate ids are treated as separate documents.
    """
    doc_sizes = docs.select(
        struct(*other_columns(docs, ("text", *PLAN_COLUMNS))).alias("row"),
        struct("source").alias("group"),
        xxhash64(lit(seed), "doc_id", "text").alias("lot"),
        count_matches(text_or_empty(), WORD_PATTERN).alias("amount"),
    )
    doc_offsets, source_sizes = compute_group_prefix_sums(doc_sizes)
    source_targets = materialize(
        _with_targets(_with_demand(source_sizes, schedules), budget, max_epochs)
    )
    plan = lookup_join(doc_offsets, source_targets, "group").withColumn(
        "positions", _schedule_positions()
    )
    return plan.select(
        "row.*",
        col("amount").alias("size"),
        col("total").alias("source_size"),
        "target",
        (col("amount") * size("positions")).alias("taken"),
        "positions",
    )


def mix_documents(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Return one row per sample from `plan_mix`, with the columns of `docs`, range-sorted by position."""
    nested_docs = docs.select(
        struct(*other_columns(docs, ())).alias("document"), "doc_id", "text", "source"
    )
    plan = plan_mix(nested_docs, schedules, budget, max_epochs, seed)
    samples = plan.select("document", "source", explode("positions").alias("position"))
    return samples.orderBy("position", "source").select("document.*")


def _with_demand(source_sizes: DataFrame, schedules: DataFrame) -> DataFrame:
    """Add each source's schedule `knots`, the cumulative `areas` up to each knot, and its mean `weight`."""
    schedule = col("schedule").cast("array<double>")
    is_valid = (size(schedule) > 0) & forall(
        schedule, lambda weight: weight.between(0, 1e300)
    )
    valid_schedule = when(is_valid, schedule).otherwise(
        raise_error("a schedule needs finite weights of 0 or more")
    )
    knots = when(size(schedule) == 1, concat(valid_schedule, valid_schedule)).otherwise(
        valid_schedule
    )
    weight_curves = schedules.select(
        struct("source").alias("group"), knots.alias("knots")
    )
    trapezoid_areas = transform(
        "knots", lambda knot, i: coalesce((get("knots", i - 1) + knot) / 2, lit(0.0))
    )
    weight_curves = weight_curves.withColumn(
        "areas", prefix_scan(trapezoid_areas, lambda a, b: a + b)
    )
    mean_weight = array_max("areas") / (size("areas") - 1)
    return source_sizes.join(weight_curves, "group", "left").withColumn(
        "weight", coalesce(mean_weight, lit(0.0))
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's `target` by water-filling: raise the words per unit weight until uncapped sources fill the budget."""
    checkpointed = checkpoint(sources, words="sum(total)")
    word_budget = budget * (checkpointed.totals["words"] or 0)
    word_cap = col("total") * max_epochs
    weight = col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > word_cap
        capped_words, uncapped_weight = checkpointed.frame.agg(
            F.sum(when(is_capped, word_cap)), F.sum(when(~is_capped, weight))
        ).first()
        next_words_per_weight = (
            (word_budget - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            return checkpointed.frame.withColumn(
                "target", least(weight * words_per_weight, word_cap.cast("double"))
            )
        words_per_weight = next_words_per_weight


def _schedule_positions() -> Column:
    """Return the position in each epoch at which the source's cumulative demand reaches the document's midpoint."""
    midpoint = col("ahead") + col("amount") / 2
    target = col("target")
    source_size = col("total")
    n_epochs = when(
        col("amount") > 0, ceil((target - midpoint) / source_size)
    ).otherwise(0)
    return transform(
        array_repeat(midpoint, n_epochs.cast("int")),
        lambda offset, epoch: _invert_schedule_area(
            (offset + epoch * source_size) / target * array_max("areas")
        ),
    )


def _invert_schedule_area(area: Column) -> Column:
    """Return the time at which the area under the schedule reaches `area`, by solving that segment's quadratic."""

    def solve_segment(segment: Column) -> Column:
        remaining_area = area - get("areas", segment)
        start_weight = get("knots", segment)
        slope = get("knots", segment + 1) - start_weight
        segment_fraction = (
            2
            * remaining_area
            / (
                start_weight
                + sqrt(
                    greatest(
                        start_weight * start_weight + 2 * slope * remaining_area,
                        lit(0.0),
                    )
                )
            )
        )
        return (segment + segment_fraction) / (size("knots") - 1)

    return let_bind(
        least(
            size(F.filter("areas", lambda cumulative_area: cumulative_area < area)),
            size("areas") - 1,
        )
        - 1,
        solve_segment,
    )
