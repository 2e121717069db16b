"""Collect Spark task metrics for a block of code from the driver's status store."""

import uuid
from contextlib import contextmanager
from dataclasses import dataclass

# Approximate metrics overhead that every task sends to the driver with its result.
_TASK_REPORT_BYTES = 20_000


@dataclass
class TrafficMetrics:
    """Stage and task counts, plus shuffle writes, driver results and the largest per-task shuffle read in bytes."""

    stages: int = 0
    tasks: int = 0
    shuffled: int = 0
    collected: int = 0
    largest_read: int = 0


@contextmanager
def traffic(spark):
    """Yield a `TrafficMetrics` that is populated when the context exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = TrafficMetrics()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        tasks = status_store.taskList(stage, 0, 1 << 20)
        metrics.stages += tasks.nonEmpty()
        metrics.tasks += tasks.size()
        for metrics_option in (
            tasks.apply(index).taskMetrics() for index in range(tasks.size())
        ):
            if metrics_option.isDefined():
                task_metrics = metrics_option.get()
                metrics.shuffled += task_metrics.shuffleWriteMetrics().bytesWritten()
                metrics.collected += max(
                    0, task_metrics.resultSize() - _TASK_REPORT_BYTES
                )
                metrics.largest_read = max(
                    metrics.largest_read,
                    task_metrics.shuffleReadMetrics().localBytesRead(),
                )
