"""Generic relational steps: filters, samples and splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_equal(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column equals ``value`` exactly (case-sensitive, no trimming)."""
    return df.where(F.col(column) == F.lit(value))


def exclude_value(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column differs from ``value``; NULLs are dropped too."""
    return df.where(F.col(column) != F.lit(value))


def in_keyed_sample(key: str, fraction: float = 0.1, seed: int = 123) -> Column:
    """True when the first 8 hex digits of ``md5('<seed>:<key>')``, read as an
    unsigned 32-bit integer, are below ``fraction * 2**32``."""
    return _key_bucket(key, seed) < F.lit(fraction * 2**32)


def keyed_sample(df: DataFrame, key: str, fraction: float = 0.1, seed: int = 123) -> DataFrame:
    """A reproducible sample that does not depend on layout: each row is
    decided by a hash of its key alone, so no shuffle is needed."""
    return df.where(in_keyed_sample(key, fraction, seed))


def _key_bucket(key: str, seed: int) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def sample_split(
    df: DataFrame, weights: Sequence[float] = (0.1, 0.9), seed: int = 123, key: str | None = None
) -> list[DataFrame]:
    """Split ``df`` into parts with the given relative weights.

    Without ``key`` this is Spark's seeded ``randomSplit`` (which rows land in
    which part depends on layout).  With ``key`` each row goes to the part
    whose share of the 32-bit range contains the first 8 hex digits of
    ``md5('<seed>:<key>')``: the same rows for any layout, and the first part
    of a (0.1, 0.9) split is exactly :func:`keyed_sample` with fraction 0.1.
    """
    if key is None:
        return df.randomSplit(list(weights), seed)
    total = float(sum(weights))
    bucket = _key_bucket(key, seed)
    parts, low = [], 0.0
    for i, w in enumerate(weights):
        high = low + w / total
        cond = bucket >= F.lit(low * 2**32)
        if i < len(weights) - 1:
            cond = cond & (bucket < F.lit(high * 2**32))
        parts.append(df.where(cond))
        low = high
    return parts


def random_split_part(
    df: DataFrame, weights: Sequence[float] = (0.1, 0.9), seed: int = 123, part: int = 0
) -> DataFrame:
    """One part of a seeded random split (which rows depends on layout)."""
    return df.randomSplit(list(weights), seed)[part]
