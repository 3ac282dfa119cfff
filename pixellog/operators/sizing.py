"""Join helpers that broadcast a side only after measuring it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest measured side that is shipped whole to every executor.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Measure a DataFrame's size: text bytes plus 8 bytes per other value.

    This runs one aggregation job over ``df``; use it only on sides that are
    expected to be small and cheap to compute (a filtered scan, a registry).
    """
    parts = [F.lit(16)]
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        else:
            parts.append(F.lit(8))
    size = parts[0]
    for p in parts[1:]:
        size = size + p
    total = df.agg(F.sum(size.cast("long")).alias("b")).first()["b"]
    return int(total or 0)


def broadcast_if_small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast join for ``df`` when it measures at most ``limit`` bytes.

    Larger sides are returned unchanged, so the planner falls back to a
    shuffle join (and adaptive execution may still pick a broadcast).
    """
    if estimated_bytes(df) <= limit:
        return F.broadcast(df)
    return df
