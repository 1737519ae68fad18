"""Set operations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame


def union_padded(*frames: DataFrame) -> DataFrame:
    """UNION ALL by column name; columns missing from a frame are filled with typed nulls."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
