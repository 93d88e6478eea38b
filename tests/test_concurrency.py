"""Tests for running pipeline steps concurrently."""

import time
from threading import Barrier

import pytest

from route_adherence.concurrency import run_concurrently
from route_adherence.sources import files, scratch


def test_steps_run_concurrently_and_return_results_in_order(spark):
    start_barrier = Barrier(2, timeout=60)

    def run_step(result):
        start_barrier.wait()
        return result

    assert run_concurrently(
        spark, lambda: run_step("first"), lambda: run_step("second")
    ) == ["first", "second"]


def test_steps_inherit_caller_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "morning")
    try:
        assert run_concurrently(
            spark, lambda: sc.getLocalProperty("spark.jobGroup.id")
        ) == ["morning"]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_failure_waits_for_other_steps_before_scratch_cleanup(spark):
    written_files = []

    def fail():
        raise ConnectionError

    def write_after_delay():
        time.sleep(0.2)
        written_files.extend(scratch.materialize(spark.range(0, 3, 1, 1)).inputFiles())

    with pytest.raises(ConnectionError), scratch.scope():
        run_concurrently(spark, fail, write_after_delay)
    assert len(written_files) == 1 and not files.exists(spark, written_files[0])
