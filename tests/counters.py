"""Collect Spark stage metrics for the jobs run inside a ``with`` block."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

JOB_GROUP_PROPERTY = "spark.jobGroup.id"


@contextmanager
def counting(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated with ``rows_read`` and ``bytes_shuffled`` when the block exits."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setLocalProperty(JOB_GROUP_PROPERTY, job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty(JOB_GROUP_PROPERTY, None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    for stage_id in {
        stage
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job_id).stageIds
    }:
        # Skipped stages may already have been evicted from the status store.
        if tracker.getStageInfo(stage_id):
            stage = status_store.lastStageAttempt(stage_id)
            metrics.update(
                rows_read=stage.inputRecords(), bytes_shuffled=stage.shuffleWriteBytes()
            )
