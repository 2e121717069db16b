"""SparkSession builder with defaults tuned for these jobs.

Every function in the package also works with an externally created session.
"""

import os
from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.app.name": "fourfold",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Iterative jobs accumulate checkpoints; let Spark clean up the unreferenced ones.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Every iteration generates the same code, so it should be compiled only once.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession.

    `settings` override spark-submit settings, which override `DEFAULT_SETTINGS`. In local mode,
    shuffles default to one partition per core.
    """
    submit_conf = _submitted_settings()
    defaults = {
        key: value
        for key, value in DEFAULT_SETTINGS.items()
        if not submit_conf.contains(key)
    }
    spark = SparkSession.builder.config(
        map={**defaults, **(settings or {})}
    ).getOrCreate()
    sc = spark.sparkContext
    if (
        sc.master.startswith("local")
        and spark.conf.get(_SHUFFLE_PARTITIONS_KEY, None) is None
    ):
        spark.conf.set(_SHUFFLE_PARTITIONS_KEY, sc.defaultParallelism)
    return spark


def _submitted_settings() -> SparkConf:
    if "PYSPARK_GATEWAY_PORT" in os.environ:
        # spark-submit has started the JVM, which holds its settings; connect to read them.
        SparkContext._ensure_initialized()
    return SparkConf()
