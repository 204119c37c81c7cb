"""Downsampling in several steps gives the same rows as in one."""

from pyspark.sql import functions as F

from tickertape.operators.history import downsample_history, merge_periods, start_of
from tickertape.sources import tables
from tickertape.testing import compare_rows


def test_hours_merge_into_the_same_days(spark, data_root):
    history = tables.history(spark, f"{data_root}/odd")
    day = start_of(86400, F.col("period_start"))
    hours = downsample_history(history, 0, 10_000)
    assert {r.resolution for r in hours.select("resolution").distinct().collect()} == {"hour"}
    merged = merge_periods(hours, F.lit("day"), day)
    assert not compare_rows(merged.collect(), downsample_history(history, 0, 0).collect())
