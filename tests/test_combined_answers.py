"""Replays by two clocks, retention, the answer snapshot and the combined series against brute force and their laws."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from compare import  normalise
from leadtime.jobs import defaults as D
from leadtime.plans import clocks, combined, retention, verification
from leadtime.sources import published
from leadtime.sources.tables import read_forecasts, read_observations

CLOCK = {"as_of": D.AS_OF, "model": "DMI"}


def same_rows(a, b) -> bool:
    return sorted(normalise(a.collect()), key=str) == sorted(normalise(b.collect()), key=str)


def test_a_new_version_replaces_the_table_as_a_whole(spark, scratch_dir):
    rows = spark.range(10).select("id", (F.col("id") % 2).alias("part"))
    assert published.read(spark, scratch_dir, rows.schema).count() == 0
    published.publish(rows, scratch_dir, ["part"])
    published.publish(rows.where("id < 3"), scratch_dir, ["part"])
    assert published.read(spark, scratch_dir, rows.schema).count() == 3

    def stop(_):
        raise RuntimeError("stopped")

    with pytest.raises(Exception, match="stopped"):
        published.publish(rows.withColumn("id", F.udf(stop, "long")("id")), scratch_dir)
    assert published.read(spark, scratch_dir, rows.schema).count() == 3


def test_later_readings_do_not_change_the_correction(spark, small):
    forecasts, observations = read_forecasts(spark, small), read_observations(spark, small)
    later = observations.withColumn("temperature", F.when(F.col("time") >= D.AS_OF, F.lit(50.0)).otherwise(F.col("temperature")))
    assert same_rows(combined.corrected_next_day(forecasts, observations, D.AS_OF), combined.corrected_next_day(forecasts, later, D.AS_OF))


@pytest.mark.parametrize("block", [900, 5000, 10**9])
def test_bias_in_blocks_equals_one_pass(spark, block):
    errors = np.random.default_rng(4).normal(1, 2, 60)
    pairs = spark.createDataFrame([(1, "DMI", 900 * i, float(e)) for i, e in enumerate(errors)], "station_id long, model_name string, predictedTime long, error double")
    bias, left = 0.0, []
    for e in errors:
        left.append(abs(e - bias))
        bias += 0.1 * (e - bias)
    r = verification.recursive_bias(pairs, block_seconds=block).first()
    assert r.pairs == 60 and np.allclose([r.final_bias, r.raw_mae, r.corrected_mae], [bias, np.abs(errors).mean(), np.mean(left)])
