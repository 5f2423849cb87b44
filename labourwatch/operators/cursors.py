"""Extraction cursors (one watermark per source, entity and region): creation,
window planning, monotone advance, change history and a replay of the run log.

The cursor table has one row per region, so joins against it are small; the
inputs that grow (pages, attempts, runs) are reduced to one row per run or per
region with grouped aggregations before they meet it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import instant

CURSOR_KEY = ["source_system", "entity_name", "region_code"]
ENTITY = "vacancies"
# Where a region's first cursor starts.
DEFAULT_START = "2025-01-01T00:00:00Z"
# Note of a cursor that a finished run set.
ADVANCED = "advanced by a finished run"


def distinct_cursors(cursors: DataFrame) -> DataFrame:
    """One row per cursor key (stored copies of a key are identical)."""
    return cursors.dropDuplicates(CURSOR_KEY)


def watermark_init(cursors: DataFrame, wanted: DataFrame, start: str = DEFAULT_START,
                   updated_at: Column | None = None) -> DataFrame:
    """Existing cursors unchanged (is_new false) plus a cursor at ``start`` for
    every wanted (source_system, region_code) without one (is_new true)."""
    cur = distinct_cursors(cursors)
    keys = wanted.select("source_system", "region_code").distinct().withColumn("entity_name", F.lit(ENTITY))
    missing = keys.join(cur.select(*CURSOR_KEY), CURSOR_KEY, "left_anti")
    now = updated_at if updated_at is not None else F.current_timestamp()
    new_rows = missing.select(*CURSOR_KEY, instant(start).alias("watermark_value"), now.alias("updated_at"),
                              F.lit(None).cast("string").alias("updated_by_run_id"),
                              F.lit("created").alias("notes"), F.lit(True).alias("is_new"))
    old_rows = cur.select(*CURSOR_KEY, "watermark_value", "updated_at", "updated_by_run_id", "notes",
                          F.lit(False).alias("is_new"))
    return old_rows.unionByName(new_rows)


def next_window(cursors: DataFrame, as_of: str, safety_lag_sec: int, parent_run_id: str) -> DataFrame:
    """Window [watermark, max(watermark, as_of - lag)] and the child run id per cursor."""
    lag = max(0, int(safety_lag_sec))
    upper = F.timestamp_add("SECOND", F.lit(-lag), instant(as_of))
    return cursors.select(
        *CURSOR_KEY, F.col("watermark_value").alias("window_from"),
        F.greatest(F.col("watermark_value"), upper).alias("window_to"),
        F.concat(F.lit(parent_run_id + "__region_"), F.col("region_code")).alias("child_run_id"))


def page_run_windows(pages: DataFrame) -> DataFrame:
    """Per (run, source, region): the greatest requested modifiedTo of its pages."""
    to = F.try_to_timestamp(F.regexp_replace(F.col("request_params").getItem("modifiedTo"), r"[zZ]$", "+00:00"),
                            F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"))
    return pages.groupBy("run_id", "source_system", "region_code").agg(F.max(to).alias("window_to"))


def advance(cursors: DataFrame, finished: DataFrame, as_of: str) -> DataFrame:
    """Move each cursor to the greatest window_to of its finished runs, never back.

    ``finished``: run_id, source_system, region_code, window_to. Per key the
    target is the greatest window_to (ties: greatest run_id); updated_by_run_id
    and updated_at are set whenever a key has finished runs. Keys without runs
    keep their row with moved false; new keys appear with moved true."""
    target = (finished.filter(F.col("window_to").isNotNull())
              .groupBy("source_system", "region_code")
              .agg(F.max_by(F.struct("window_to", "run_id"), F.struct("window_to", "run_id")).alias("_t"))
              .select("source_system", "region_code", F.lit(ENTITY).alias("entity_name"),
                      F.col("_t.window_to").alias("_target"), F.col("_t.run_id").alias("_by")))
    cur = distinct_cursors(cursors).withColumn("_exists", F.lit(True))
    j = cur.join(target, CURSOR_KEY, "full_outer")
    has_run = F.col("_target").isNotNull()
    new_value = F.when(has_run, F.greatest(F.col("watermark_value"), F.col("_target"))).otherwise(F.col("watermark_value"))
    moved = has_run & (F.col("_exists").isNull() | ~F.col("watermark_value").eqNullSafe(new_value))
    return j.select(
        *CURSOR_KEY, new_value.alias("watermark_value"),
        F.when(has_run, instant(as_of)).otherwise(F.col("updated_at")).alias("updated_at"),
        F.when(has_run, F.col("_by")).otherwise(F.col("updated_by_run_id")).alias("updated_by_run_id"),
        F.when(has_run, F.lit(ADVANCED)).otherwise(F.col("notes")).alias("notes"),
        F.col("watermark_value").alias("old_watermark_value"),
        F.col("_exists").isNull().alias("is_new"), moved.alias("moved"))


def history_rows(advanced: DataFrame) -> DataFrame:
    """Audit rows: new keys ('insert') and keys whose value changed ('update')."""
    changed = F.col("is_new") | ~F.col("old_watermark_value").eqNullSafe(F.col("watermark_value"))
    return advanced.filter(changed).select(
        *CURSOR_KEY, "old_watermark_value", F.col("watermark_value").alias("new_watermark_value"),
        F.col("updated_by_run_id").alias("changed_by_run_id"),
        F.when(F.col("is_new"), F.lit("insert")).otherwise(F.lit("update")).alias("change_source"),
        F.col("updated_at").alias("changed_at"))


def region_of_run(run_id: Column) -> Column:
    """The text after '__region_' up to the next '__' or the end."""
    return F.nullif(F.regexp_extract(run_id, r"__region_(.*?)(__|$)", 1), F.lit(""))


def replay(runs: DataFrame, start: str = DEFAULT_START) -> DataFrame:
    """Final cursor and number of raising steps per (source, region) when the
    runs are applied in (started_at, run_id) order.

    A step raises the cursor when its window_to exceeds the running maximum of
    all earlier windows (and the start). The running maximum is a windowed max
    per region over the run log, which holds one row per run."""
    r = runs.select("source_system", region_of_run(F.col("run_id")).alias("region_code"),
                    "run_id", "started_at", "window_to")
    w = (Window.partitionBy("source_system", "region_code").orderBy("started_at", "run_id")
         .rowsBetween(Window.unboundedPreceding, -1))
    before = F.greatest(F.coalesce(F.max("window_to").over(w), instant(start)), instant(start))
    steps = r.withColumn("_raise", F.col("window_to") > before)
    return steps.groupBy("source_system", "region_code").agg(
        F.greatest(F.max("window_to"), instant(start)).alias("watermark_value"),
        F.count_if(F.col("_raise")).cast("bigint").alias("changes"))


# A page is given up after five server errors, so a run with that many may have left data unread.
PAGE_TRIES = 5


def unread_windows(cursors: DataFrame, runs: DataFrame) -> DataFrame:
    """Windows per region that its cursor has passed though no run read them in full: gap_from, gap_to, runs_tried.

    A region is looked at from its first run's window to its watermark. Sorted by their start, the windows that were
    read leave a gap where one starts after the greatest end before it. Runs that tried a gap are all that start before
    its end but those that end by its start, two running counts, so no run is paired with a gap."""
    source = ["source_system", "region_code"]
    asked = (runs.where(F.col("dag_id").isin("ingest_region", "ingest_backfill") & (F.col("window_from") < F.col("window_to")))
             .select("source_system", region_of_run(F.col("run_id")).alias("region_code"), "window_from", "window_to",
                     (F.col("status").isin("success", "partial") & (F.col("http_5xx_count") < PAGE_TRIES)).alias("read")))
    spans = (distinct_cursors(cursors).where(F.col("entity_name") == ENTITY).select(*source, "watermark_value")
             .join(asked.groupBy(*source).agg(F.min("window_from").alias("first")), source)
             .where(F.col("first") < F.col("watermark_value")))
    # The ends of the span count as read instants, so gaps at its start and end show as well.
    ends = spans.select(*source, F.explode(F.array("first", "watermark_value")).alias("low")).withColumn("high", F.col("low"))
    read = (asked.where("read").join(spans, source).where(F.col("window_from") < F.col("watermark_value"))
            .select(*source, F.col("window_from").alias("low"), F.least("window_to", "watermark_value").alias("high")))
    w = Window.partitionBy(*source).orderBy("low", "high")
    covered = F.max("high").over(w.rowsBetween(Window.unboundedPreceding, -1))
    gaps = (ends.unionByName(read).withColumn("gap_from", covered).where(F.col("gap_from") < F.col("low"))
            .select(*source, "gap_from", F.col("low").alias("gap_to")))

    # In order of time: a gap's end counts starts before it, its start counts ends up to it.
    tried = asked.where("not read")
    marks = [tried.select(*source, F.col("window_from").alias("at"), F.lit(1).alias("step"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
             tried.select(*source, F.col("window_to").alias("at"), F.lit(1).alias("step"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
             gaps.select(*source, F.col("gap_to").alias("at"), F.lit(0).alias("step"), F.lit(0).alias("starts"), F.lit(0).alias("ends"), "gap_from"),
             gaps.select(*source, F.col("gap_from").alias("at"), F.lit(2).alias("step"), F.lit(0).alias("starts"), F.lit(0).alias("ends"), "gap_from")]
    timeline = marks[0]
    for more in marks[1:]:
        timeline = timeline.unionByName(more, allowMissingColumns=True)
    so_far = Window.partitionBy(*source).orderBy("at", "step").rowsBetween(Window.unboundedPreceding, 0)
    counted = timeline.withColumn("starts", F.sum("starts").over(so_far)).withColumn("ends", F.sum("ends").over(so_far)).where("gap_from is not null")
    at_end = F.col("step") == 0
    return counted.groupBy(*source, "gap_from").agg(
        F.max(F.when(at_end, F.col("at"))).alias("gap_to"),
        (F.max(F.when(at_end, F.col("starts"))) - F.max(F.when(~at_end, F.col("ends")))).alias("runs_tried"))


def cycle_history(cursors: DataFrame, runs: DataFrame, start: str = DEFAULT_START) -> DataFrame:
    """The history that ingest cycles leave when they run one after another.

    runs: run_id, source_system, region_code, window_to and critical. Runs with the same window_to are a cycle. As the
    ends of cycles ascend, a key's cursor before a cycle is the end of its last finished one, so no cycle waits for another."""
    ended = runs.where(F.col("window_to").isNotNull())
    # One row per cycle.
    cycles = ended.select("window_to").distinct().withColumn("cycle_no", F.row_number().over(Window.orderBy("window_to")))
    per_key = ended.groupBy("source_system", F.lit(ENTITY).alias("entity_name"), "region_code", "window_to").agg(
        F.max(F.when(~F.col("critical"), F.col("run_id"))).alias("run"))
    held = distinct_cursors(cursors).select(*CURSOR_KEY, F.col("watermark_value").alias("held"), F.lit(True).alias("known"))
    order = Window.partitionBy(*CURSOR_KEY).orderBy("window_to")
    finished = F.max(F.when(F.col("run").isNotNull(), F.col("window_to"))).over(order.rowsBetween(Window.unboundedPreceding, -1))
    steps = per_key.join(held, CURSOR_KEY, "left").join(cycles, "window_to").withColumns({
        "before": F.greatest(F.when(F.col("known"), F.col("held")).otherwise(instant(start)), finished),
        "created": F.col("known").isNull() & (F.row_number().over(order) == 1)})

    def rows(source: str, old: Column, new: Column, run: Column) -> DataFrame:
        return steps.where(F.col("created") if source == "insert" else moves).select(
            "cycle_no", *CURSOR_KEY, F.lit(source).alias("change_source"), old.alias("old_watermark_value"),
            new.alias("new_watermark_value"), run.alias("changed_by_run_id"))

    moves = F.col("run").isNotNull() & (F.col("before").isNull() | (F.col("window_to") > F.col("before")))
    none = F.lit(None)
    return rows("insert", none.cast("timestamp"), instant(start), none.cast("string")).unionByName(
        rows("update", F.col("before"), F.col("window_to"), F.col("run")))
