"""Streaming jobs: the stream ingest equals the batch append for a split into
several micro-batches and across a stop and restart; streaming volume counts
equal the batch counts."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from labourwatch.plans import ingest
from labourwatch.sinks.tables import Tables
from labourwatch.sources.tables import read_table
from labourwatch.streaming import ingest as SI
from labourwatch.streaming import volumes as SV


def _land_in_parts(df, folder, order_cols, parts):
    """Write ``df`` into ``folder`` as ``parts`` files, one write per part, in the
    order of ``order_cols`` (a test landing area built from the given table)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order_cols)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def _keys(rows):
    return sorted((r["source_system"], r["vacancy_id"], r["source_modified_at_raw"], r["page_uid"], r["item_pos"])
                  for r in rows)


def test_stream_ingest_equals_batch_across_restart(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="stream-")
    pages = ingest.read_pages(spark, sf001)
    first = pages.filter(F.col("fetched_at") <= pages.agg(F.percentile_approx("fetched_at", 0.5)).first()[0])
    rest = pages.join(first.select("page_uid"), "page_uid", "left_anti")
    landing, lake, ck = f"{scratch}/landing", f"{scratch}/lake", f"{scratch}/ck"
    _land_in_parts(first, landing, ["fetched_at", "page_uid"], 2)
    SI.run_stream_ingest(spark, sf001, lake, ck, pages_path=landing, files_per_trigger=1)
    _land_in_parts(rest, landing, ["fetched_at", "page_uid"], 2)
    SI.run_stream_ingest(spark, sf001, lake, ck, pages_path=landing, files_per_trigger=1)
    got = _keys(SI.appended_versions(spark, lake).collect())
    want = _keys(ingest.raw_append(spark, sf001).collect())
    assert got == want
    quarantined = Tables(spark, lake).read("quarantine").count()
    assert quarantined == ingest.quarantine_append(spark, sf001).count()


def test_stream_volumes_equal_batch_counts(spark, sf001):
    scratch = tempfile.mkdtemp(prefix="volumes-")
    log = read_table(spark, sf001, "vacancy_versions")
    landing = f"{scratch}/log"
    _land_in_parts(log, landing, ["id"], 3)
    SV.run_volume_stream(spark, sf001, f"{scratch}/out", f"{scratch}/ck", log_path=landing, files_per_trigger=1)
    got = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/out").collect())
    want = sorted(tuple(r) for r in SV.volume_counts(log).collect())
    assert got == want
    assert os.path.isdir(f"{scratch}/ck")
