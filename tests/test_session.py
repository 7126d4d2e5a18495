"""Tests for running pipeline steps concurrently."""

from threading import Barrier

import pytest

from claimcast.session import run_concurrently


def test_steps_run_concurrently_and_preserve_result_order(spark):
    barrier = Barrier(2, timeout=60)

    def count_rows(num_rows):
        barrier.wait()
        return spark.range(num_rows).count()

    assert run_concurrently(spark, lambda: count_rows(5), lambda: count_rows(2)) == [
        5,
        2,
    ]


def test_steps_inherit_scheduler_pool_and_isolate_local_properties(spark):
    sc = spark.sparkContext
    barrier = Barrier(2, timeout=60)

    def run_step(description):
        sc.setJobDescription(description)
        barrier.wait()
        return [
            *map(sc.getLocalProperty, ["spark.scheduler.pool", "spark.job.description"])
        ]

    sc.setLocalProperty("spark.scheduler.pool", "nightly")
    try:
        properties = run_concurrently(
            spark, lambda: run_step("risk"), lambda: run_step("cost")
        )
    finally:
        sc.setLocalProperty("spark.scheduler.pool", None)
    assert properties == [["nightly", "risk"], ["nightly", "cost"]]


def test_exception_is_raised_after_all_steps_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
