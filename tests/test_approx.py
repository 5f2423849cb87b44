"""Approximate aggregates against exact brute-force values within their
stated error bounds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from labourwatch.plans import approx
from labourwatch.plans.common import mart_versions, snapshot_tr


def test_salary_quantiles_within_rank_bounds(spark, sf001):
    got = {(r["dt"], r["region_norm"]): r for r in approx.approx_salary_quantiles(spark, sf001).collect()}
    snap, _, _ = snapshot_tr(spark, sf001, None, None)
    groups = {}
    for r in snap.filter(F.col("is_active") & F.col("salary_mid").isNotNull()).select(
            "dt", "region_norm", "salary_mid").collect():
        groups.setdefault((r["dt"], r["region_norm"]), []).append(float(r["salary_mid"]))
    assert got.keys() == groups.keys()
    for k, values in groups.items():
        v = np.array(sorted(values))
        r = got[k]
        assert r["n"] == len(v)
        for q, name in ((0.5, "salary_median_approx"), (0.9, "salary_p90_approx")):
            lo = np.quantile(v, max(0.0, q - 0.01))
            hi = np.quantile(v, min(1.0, q + 0.01))
            assert lo - 1e-6 <= r[name] <= hi + 1e-6, (k, q, r[name], lo, hi)


def test_sketch_path_for_large_groups(spark):
    # Made-up salaries for the test: one large skewed group, one tiny group
    # with two values, and a group with repeated values.
    big = spark.range(5000).select(F.lit("big").alias("g"),
                                   ((F.col("id") * 7919) % 100000 + 20000).cast("decimal(14,2)").alias("salary_mid"))
    tiny = spark.createDataFrame([("tiny", 10000.0), ("tiny", 30000.0)], "g string, salary_mid double") \
        .select("g", F.col("salary_mid").cast("decimal(14,2)").alias("salary_mid"))
    same = spark.range(300).select(F.lit("same").alias("g"), F.lit(50000).cast("decimal(14,2)").alias("salary_mid"))
    df = big.unionByName(tiny).unionByName(same)
    got = {r["g"]: r for r in approx.salary_quantiles(df, ["g"]).collect()}
    values = {}
    for r in df.collect():
        values.setdefault(r["g"], []).append(float(r["salary_mid"]))
    for g, vs in values.items():
        v = np.array(sorted(vs))
        assert got[g]["n"] == len(v)
        for i, q in enumerate((0.5, 0.9)):
            lo, hi = np.quantile(v, q - 0.01), np.quantile(v, q + 0.01)
            assert lo - 1e-6 <= got[g][f"_q{i}"] <= hi + 1e-6, (g, q)
