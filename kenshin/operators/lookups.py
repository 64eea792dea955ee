"""Code lookups: per-row joins to small reference tables, and the OID catalog.

Per-row lookups are left joins.  The reference table is broadcast only when
the optimizer's size estimate of it is within a limit (no job runs for the
check); a larger table falls back to a shuffle join chosen by Catalyst.  Lookups with a constant key (object
identifiers in the catalog) resolve once on the driver into literals, since
the key is the same for every row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kenshin.sources.tables import lookup_table

OID_CATALOG = "$oid_catalog$"
# Largest reference table (bytes, as the optimizer estimates it) that is
# broadcast to every task.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024
# Largest catalog resolved into literals on the driver.
CATALOG_ROW_LIMIT = 10_000

_catalogs: dict[tuple[str, str], dict[str, str | None]] = {}


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of ``df`` (no job runs); a large number when unknown."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return 1 << 62


def bounded_broadcast(dim: DataFrame, limit: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast ``dim`` when its estimated size is within ``limit``, else leave the
    join strategy to Catalyst (a shuffle join, with adaptive skew handling)."""
    return F.broadcast(dim) if estimated_bytes(dim) <= limit else dim


def join_lookup(
    df: DataFrame,
    key: Column,
    dim: DataFrame,
    prefix: str,
    default_on_miss: str | None = None,
) -> DataFrame:
    """Left-join ``dim(code, value, label)`` on ``key``.

    Adds ``<prefix>_hit``, ``<prefix>_value`` and ``<prefix>_label``.  A miss or a
    null key gives ``default_on_miss`` for value and label; a hit whose value is
    null stays null.
    """
    k = f"__{prefix}_key"
    right = bounded_broadcast(
        dim.select(
            F.col("code").alias(k),
            F.lit(True).alias(f"{prefix}_hit"),
            F.col("value").alias(f"__{prefix}_v"),
            F.col("label").alias(f"__{prefix}_l"),
        )
    )
    out = df.withColumn(k, key).join(right, on=k, how="left")
    hit = F.coalesce(F.col(f"{prefix}_hit"), F.lit(False))
    dflt = F.lit(default_on_miss).cast("string")
    return (
        out.withColumn(f"{prefix}_hit", hit)
        .withColumn(f"{prefix}_value", F.when(hit, F.col(f"__{prefix}_v")).otherwise(dflt))
        .withColumn(f"{prefix}_label", F.when(hit, F.col(f"__{prefix}_l")).otherwise(dflt))
        .drop(k, f"__{prefix}_v", f"__{prefix}_l")
    )


def oid_catalog(spark: SparkSession, data_dir: str) -> dict[str, str | None]:
    """The reserved catalog of symbolic names to object identifiers.

    A small fixed table: read once per application and table folder, with
    its size checked.
    """
    key = (spark.sparkContext.applicationId, data_dir.rstrip("/"))
    if key not in _catalogs:
        rows = lookup_table(spark, data_dir, OID_CATALOG).limit(CATALOG_ROW_LIMIT + 1).collect()
        if len(rows) > CATALOG_ROW_LIMIT:
            raise ValueError("OID catalog is larger than a constant lookup should be")
        _catalogs[key] = {r["code"]: r["value"] for r in rows}
    return dict(_catalogs[key])


def oid(catalog: dict[str, str | None], name: str) -> Column:
    """Literal identifier for ``name``; null when the catalog lacks it."""
    return F.lit(catalog.get(name)).cast("string")
