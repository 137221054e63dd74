"""Fault injection: simulate node failure by interrupting a job or dropping its shuffle output."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from threading import Event, Thread
from unittest.mock import patch

import pytest
from pyspark.sql import SparkSession


class SimulatedInterruption(Exception):
    """Raised to deliberately interrupt a job under test."""


@contextmanager
def stopped_at(owner: object, name: str, call: int = 1) -> Iterator[None]:
    """Interrupt the enclosed job on invocation number ``call`` of a function or method."""
    original = getattr(owner, name)
    call_counter = count(1)

    def call_or_interrupt(*args, **kwargs):
        if next(call_counter) >= call:
            raise SimulatedInterruption
        return original(*args, **kwargs)

    with patch.object(owner, name, call_or_interrupt), pytest.raises(
        SimulatedInterruption
    ):
        yield


@contextmanager
def losing_shuffle_output(spark: SparkSession) -> Iterator[None]:
    """Simulate executor loss by unregistering all shuffle output, at most once per job."""
    spark_env = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get()
    stop_event, affected_jobs = Event(), set()

    def drop_shuffle_output() -> None:
        while not stop_event.wait(0.02):
            active_jobs = set(spark.sparkContext.statusTracker().getActiveJobsIds())
            if active_jobs and active_jobs.isdisjoint(affected_jobs):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                affected_jobs.update(active_jobs)

    thread = Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
    assert affected_jobs, "no job ran long enough to lose anything"
