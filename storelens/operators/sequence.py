"""Per-key sequences that stay balanced when one key is huge.

A window ``partitionBy(key).orderBy(...)`` sends every row of a key to one
task.  When one customer holds a third of all rows, that task does a third of
the work.  :func:`ordered_sequence` computes the same row numbers and
previous/next values without that hot spot:

1. Range-shuffle on ``(key, *order)``.  Range bounds are sampled over the full
   sort key, so a hot key is cut across many partitions.  Each row gets its
   partition id and its position in the partition; the result is checkpointed
   so that every later step sees the same cut.
2. Number rows and take previous/next values inside each
   ``(partition, key)`` segment.  A segment is at most one partition, so no
   task grows with the largest key.
3. Only keys that touch a partition edge can continue in another partition.
   Their segments (at most two per partition) are summarised, and a window
   over those few rows yields, per segment, how many rows of the key come
   before it and the neighbouring segments' edge values.
4. That summary, bounded by twice the partition count, is broadcast and
   joined back to fix the first and last row of each segment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import checkpointed

_PART = "_seq_part"
_POS = "_seq_pos"


def ordered_sequence(
    df: DataFrame,
    key: str,
    order: Sequence[Column],
    carry: Sequence[str],
    seq_col: str = "seq",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``seq_col`` (1, 2, ... within ``key`` in ``order``) and, for each
    column ``c`` in ``carry``, ``prev_c`` and ``next_c``: its value on the
    previous and next row of the same key (NULL at the key's edges).

    ``order`` must be a total order up to rows that are identical in the
    output; ties among identical rows may be numbered either way.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(key).asc_nulls_first(), *order]

    ranged = (
        df.repartitionByRange(n, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(_POS, F.monotonically_increasing_id())
    )
    ranged = checkpointed(ranged)

    seg = Window.partitionBy(_PART, key).orderBy(_POS)
    local = ranged.select(
        "*",
        F.row_number().over(seg).alias("_seq_local"),
        F.lead(_POS).over(seg).alias("_seq_next_pos"),
        *[F.lag(c).over(seg).alias(f"_seq_lprev_{c}") for c in carry],
        *[F.lead(c).over(seg).alias(f"_seq_lnext_{c}") for c in carry],
    )

    edges_of_part = ranged.groupBy(_PART).agg(
        F.min(key).alias("_seq_first_key"), F.max(key).alias("_seq_last_key")
    )
    values = F.struct(*[F.col(c) for c in carry]) if carry else F.lit(None)
    edge_segments = (
        ranged.join(F.broadcast(edges_of_part), _PART)
        .where(
            F.col(key).eqNullSafe(F.col("_seq_first_key"))
            | F.col(key).eqNullSafe(F.col("_seq_last_key"))
        )
        .groupBy(_PART, key)
        .agg(
            F.count(F.lit(1)).alias("_seq_n"),
            F.min_by(values, F.col(_POS)).alias("_seq_head"),
            F.max_by(values, F.col(_POS)).alias("_seq_tail"),
        )
    )
    across = Window.partitionBy(key).orderBy(_PART)
    fixes = edge_segments.select(
        _PART,
        key,
        F.coalesce(
            F.sum("_seq_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_seq_offset"),
        F.lag("_seq_tail").over(across).alias("_seq_prev_tail"),
        F.lead("_seq_head").over(across).alias("_seq_next_head"),
    )

    joined = local.join(F.broadcast(fixes), [_PART, key], "left")
    first = F.col("_seq_local") == 1
    last = F.col("_seq_next_pos").isNull()
    out = [F.col(c) for c in df.columns]
    out.append((F.col("_seq_local") + F.coalesce(F.col("_seq_offset"), F.lit(0))).cast("int").alias(seq_col))
    for c in carry:
        out.append(
            F.when(first, F.col("_seq_prev_tail").getField(c))
            .otherwise(F.col(f"_seq_lprev_{c}"))
            .alias(f"prev_{c}")
        )
        out.append(
            F.when(last, F.col("_seq_next_head").getField(c))
            .otherwise(F.col(f"_seq_lnext_{c}"))
            .alias(f"next_{c}")
        )
    return joined.select(*out)
