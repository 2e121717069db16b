"""Locate tokenizer definitions and broadcast them to the executors."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

MAX_DEFINITION_BYTES = 64 << 20


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of tokenizer file `name` in `folder`, which defaults to `$TOKENIZER_DIR`."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a `tokenizers` JSON file, which only needs to exist on the driver."""
    file = Path(path)
    if file.stat().st_size > MAX_DEFINITION_BYTES:
        raise ValueError(
            f"{path} is larger than {MAX_DEFINITION_BYTES} bytes, too large for a tokenizer"
        )
    return spark.sparkContext.broadcast(file.read_text(encoding="utf-8"))
