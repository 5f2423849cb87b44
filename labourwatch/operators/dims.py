"""Small dimension tables and size-checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.normalize import UNKNOWN, status_key

# A side is broadcast only when it has at most this many rows.
BROADCAST_ROW_LIMIT = 100_000


def bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most max_rows + 1)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast hint for a side proven to be small; otherwise a plain shuffle join
    (AQE may still convert it at run time from measured sizes)."""
    return F.broadcast(df) if bounded(df, max_rows) else df


def status_lookup(df: DataFrame, status_map: DataFrame, status_col: str = "status_raw",
                  out_norm: str = "status_norm", out_active: str = "is_active") -> DataFrame:
    """Left-join the status dictionary on lower(trim(status)); no match gives
    UNKNOWN and a NULL active flag."""
    dim = status_map.select(F.col("status_raw_norm").alias("_skey"),
                            F.col("status_norm").alias("_snorm"),
                            F.col("is_active").alias("_sactive"))
    out = (df.withColumn("_skey", status_key(F.col(status_col)))
             .join(broadcast_if_bounded(dim, 10_000), "_skey", "left")
             .withColumn(out_norm, F.coalesce(F.col("_snorm"), F.lit(UNKNOWN)))
             .withColumn(out_active, F.col("_sactive"))
             .drop("_skey", "_snorm", "_sactive"))
    return out


def status_map_upsert(status_map: DataFrame, overrides: DataFrame) -> DataFrame:
    """Seed or override dictionary entries: an override replaces the row with the
    same status_raw_norm, all other rows stay."""
    cols = ["status_raw_norm", "status_norm", "is_active"]
    kept = status_map.select(*cols).join(overrides.select("status_raw_norm"), "status_raw_norm", "left_anti")
    return kept.unionByName(overrides.select(*cols))
