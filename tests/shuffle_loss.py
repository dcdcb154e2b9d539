"""Simulate executor loss in local mode by unregistering shuffle output while jobs are running."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Drop all shuffle output once per job run in this context, then assert that at least one stage was retried."""
    sc, stop_event = spark.sparkContext, Event()
    status_tracker = sc.statusTracker()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()

    def drop_shuffle_outputs() -> set[int]:
        affected_job_ids: set[int] = set()
        while not stop_event.wait(0.002):
            if new_job_ids := set(status_tracker.getActiveJobsIds()) - affected_job_ids:
                map_output_tracker.removeOutputsOnExecutor("driver")
                affected_job_ids |= new_job_ids
        return affected_job_ids

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(drop_shuffle_outputs)
        try:
            yield
        finally:
            stop_event.set()
    stages = (
        status_tracker.getStageInfo(stage_id)
        for job_id in future.result()
        for stage_id in status_tracker.getJobInfo(job_id).stageIds
    )
    assert any(stage and stage.currentAttemptId for stage in stages)
