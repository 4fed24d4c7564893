"""Join and ranking operators against brute force on small made-up frames with odd rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F
from leadtime.operators.nearest import nearest_within
from leadtime.operators.ranking import first_per_group, one_per_row_id


def test_nearest_within_equals_brute_force(spark):
    rng = random.Random(11)
    left = [(rng.choice([1, 2]), rng.randint(0, 3000)) for _ in range(200)] + [(1, 1000), (3, 50)]
    # Made-up readings, with an exact tie on both sides of 1000 and a repeated time.
    right = [(rng.choice([1, 2]), rng.randint(0, 3000), i) for i in range(100)]
    right += [(1, 700, 500), (1, 1300, 501), (1, 1300, 499), (1, 1300, 502)]
    lt = spark.createDataFrame(left, "station long, t long")
    rt = spark.createDataFrame(right, "station long, time long, rid long")
    got = {(r["station"], r["t"]): (r["time"], r["rid"])
           for r in nearest_within(lt, rt, ["station"], "t", "time", "rid", 300).collect()}
    want = {}
    for s, t in set(left):
        cands = [(abs(time - t), rid, time) for st, time, rid in right if st == s and abs(time - t) <= 300]
        if cands:
            d, rid, time = min(cands)
            want[(s, t)] = (time, rid)
    assert got == want


def test_first_per_group_ignores_partitioning(spark):
    rng = random.Random(3)
    data = [(rng.randint(0, 9), rng.choice([None, 1, 2, 3]), k) for k in range(500)]
    df = spark.createDataFrame(data, "g long, o int, row_id long")
    order = [F.col("o").asc_nulls_last(), F.col("row_id").asc()]
    a = sorted(map(tuple, first_per_group(df, ["g"], order).collect()))
    b = sorted(map(tuple, first_per_group(df.repartition(7, "row_id"), ["g"], order).collect()))
    want = sorted(min((r for r in data if r[0] == g), key=lambda r: (r[1] is None, r[1] or 0, r[2]))
                  for g in {r[0] for r in data})
    assert a == b == want


def test_one_per_row_id_drops_only_copies(spark):
    rows = [(1, "a", float("nan")), (1, "a", float("nan")), (2, None, 1.0), (2, None, 1.0), (3, "b", None)]
    df = spark.createDataFrame(rows, "row_id long, s string, x double")
    assert sorted(r["row_id"] for r in one_per_row_id(df).collect()) == [1, 2, 3]
