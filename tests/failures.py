"""Fault injection that simulates executor loss in a local Spark session."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

from pyspark.sql import SparkSession


@contextmanager
def losing_shuffle_output(spark: SparkSession, every: int = 1) -> Iterator[None]:
    """Drop all shuffle output once during each ``every``-th job to force recomputation."""
    sc, stop_event = spark.sparkContext, Event()
    map_output_tracker = sc._jsc.sc().env().mapOutputTracker()
    status_tracker = sc.statusTracker()

    def inject_failures() -> set[int]:
        affected_jobs = set()
        while not stop_event.wait(0.002):
            if (
                new_jobs := {
                    job for job in status_tracker.getActiveJobsIds() if job % every == 0
                }
                - affected_jobs
            ):
                affected_jobs |= new_jobs
                map_output_tracker.removeOutputsOnExecutor(
                    sc._jsc.sc().env().executorId()
                )
        return affected_jobs

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    assert future.result(), "no job lost anything"
