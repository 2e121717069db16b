"""Jobs that load, validate and score sparse examples."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from fourfold.operators.learning.examples import (
    BAD_LABEL,
    ENTRY_LISTS,
    VALID,
    example_status,
    invalid_examples,
    valid_examples,
)
from fourfold.operators.learning.model import load_model
from fourfold.operators.learning.scoring import predict
from fourfold.plans.joins import lookup_join
from fourfold.plans.ordering import number_rows
from fourfold.sources.outputs import OutputPublisher
from fourfold.sources.records import validate_records

# Number of low bits of an example id that hold its position in the file; the high bits hold the file index.
POSITION_BITS = 32


def load_records(records: DataFrame, output: OutputPublisher) -> DataFrame:
    """Write the valid examples from a record scan to the `examples` table, partitioned by shard.

    Each row gets an `example_id` that is unique in the table, increases in read order, and is
    deterministic for the same input files.
    """
    file_key = struct(
        *(name for name in ("shard", "file_id", "path") if name in records.columns)
    )
    examples = validate_records(records, output).withColumn("file", file_key)
    file_indices = number_rows(examples.select("file").distinct(), ["file"]).all()
    examples_with_ids = lookup_join(examples, file_indices, "file").selectExpr(
        f"shiftleft(position, {POSITION_BITS}) + pos AS example_id",
        "* EXCEPT (file, position)",
    )
    return output.write_table("examples", examples_with_ids, split_by=["shard"])


def validate(examples: DataFrame, output: OutputPublisher) -> DataFrame:
    """Write valid rows to `examples` and quarantine the rest; return all rows with their `status`."""
    accepted, rejected = output.load(
        "examples", valid_examples(examples), invalid_examples(examples)
    )
    return accepted.withColumn("status", lit(VALID)).unionByName(rejected)


def score(
    examples: DataFrame,
    weights: DataFrame,
    output: OutputPublisher,
    absent_weight: float = 1.0,
) -> DataFrame:
    """Write `scores` for every example with valid feature arrays, whether or not it has a label.

    Features missing from the model default to `absent_weight`; use 0 for ridge and lasso models.
    """
    output.quarantine(
        "examples", invalid_examples(examples).filter(col("status") != BAD_LABEL)
    )
    scorable = examples.filter(example_status().isin(VALID, BAD_LABEL)).select(
        "example_id", "label", *ENTRY_LISTS
    )
    scores = predict(scorable, load_model(weights), absent_weight, key="example_id")
    return output.write_table("scores", scores.drop("label"))
