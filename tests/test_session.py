import time

import pytest

from smeltery.session import run_concurrently, temporary_settings


def test_temporary_settings_restores_config_after_exception(spark):
    with pytest.raises(KeyError), temporary_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "shop.name": "x"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
        raise KeyError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("shop.name", None),
    ) == ("8", None)


def test_run_concurrently_returns_results_in_submission_order(spark):
    assert run_concurrently(spark, spark.range(5).count, lambda: "quick") == [
        5,
        "quick",
    ]


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    finished = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, lambda: finished.append(time.sleep(0.2)))
    assert finished
