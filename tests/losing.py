"""Fault injection for testing that jobs recover from worker failures."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession

_POLL_SECONDS = 0.05


@contextmanager
def losing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Repeatedly simulate losing the worker that holds all shuffle output while the context is active.

    Spark aborts a stage after repeated failures, so each injection waits for the jobs affected by the previous
    one to finish. On exit, assert that at least one stage was retried.
    """
    scala_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = scala_context.env().blockManager().blockManagerId().host()
    stop_event = Event()

    def has_retried_stage(job_id: int) -> bool:
        stages = map(tracker.getStageInfo, tracker.getJobInfo(job_id).stageIds)
        return any(stage and stage.currentAttemptId > 0 for stage in stages)

    def inject_failures() -> int:
        affected_jobs, retries = set(), 0
        while not stop_event.wait(_POLL_SECONDS):
            active_jobs = set(tracker.getActiveJobsIds())
            if active_jobs and active_jobs.isdisjoint(affected_jobs):
                scala_context.dagScheduler().workerRemoved(
                    "worker", host, "made up for the test"
                )
                affected_jobs, retries = active_jobs, retries + sum(
                    map(has_retried_stage, affected_jobs)
                )
        return retries + sum(map(has_retried_stage, affected_jobs))

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result() > 0
