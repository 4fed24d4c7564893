"""Bucket labels and widths against plain integer arithmetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from leadtime.functions.timegrid import bucket_label, floor_to, horizon_width, utc_date, utc_day


def python_label(t: int, w: int) -> int:
    return (t + w // 2) // w * w


def python_width(t: int, clock: int) -> int:
    for horizon, width in ((86400, 900), (172800, 7200), (345600, 10800)):
        if t < clock + horizon:
            return width
    return 21600


def test_labels_and_widths_match_integer_arithmetic(spark):
    rng = random.Random(5)
    clock = 1743511980
    times = [rng.randint(-10**7, 2 * 10**9) for _ in range(2000)]
    # Exact half-bucket points, tier boundaries and negative halves.
    times += [450, -450, 449, -451, 3600, -3600, clock + 86400, clock + 86399, clock + 172800, clock + 345600,
              clock + 345599, 1705320000 + 450, 1705320000 - 450]
    df = spark.createDataFrame([(t,) for t in times], "t long")
    out = df.select(
        "t",
        bucket_label("t", 900).alias("l900"),
        bucket_label("t", 21600).alias("l21600"),
        horizon_width("t", clock).alias("w"),
        bucket_label("t", horizon_width("t", clock)).alias("lw"),
        floor_to("t", 3600).alias("hour"),
        utc_day("t").alias("day"),
    ).collect()
    for r in out:
        t = r["t"]
        assert r["l900"] == python_label(t, 900)
        assert r["l21600"] == python_label(t, 21600)
        assert r["w"] == python_width(t, clock)
        assert r["lw"] == python_label(t, python_width(t, clock))
        assert r["hour"] == t // 3600 * 3600
        assert r["day"] == utc_date(t)
        assert abs(t - r["lw"]) <= r["w"] // 2


def test_half_rounds_up(spark):
    got = spark.createDataFrame([(450,), (1350,), (-450,)], "t long").select(bucket_label(F.col("t"), 900)).collect()
    assert [r[0] for r in got] == [900, 1800, 0]
