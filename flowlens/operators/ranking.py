"""Top-n selections with explicit, deterministic tie-breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(df: DataFrame, n: int, order: Sequence[Column], rank_col: str = "customer_rank") -> DataFrame:
    """The first ``n`` rows under ``order``, numbered 1..n in ``rank_col``.

    The limit is applied before numbering, so Spark plans a bounded top-n
    (each task keeps ``n`` rows) instead of a global sort; the numbering then
    runs over at most ``n`` rows.
    """
    limited = df.orderBy(*order).limit(int(n))
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_n_per_group(df: DataFrame, group: Sequence[str], n: int, order: Sequence[Column],
                    rank_col: str = "customer_rank") -> DataFrame:
    """The first ``n`` rows of every group; Spark limits each group before the window sort."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).filter(F.col(rank_col) <= int(n))


def running_share(df: DataFrame, value: str, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """Position, share of the grand total and cumulative share of ``value`` under a total order.

    A distributed prefix sum: rows are range-partitioned on the order (each
    partition holds one contiguous slice of the ranking) and frozen with a
    checkpoint in the shared folder, so the slices cannot change between the
    two uses below. Each slice is numbered and summed locally; the per-slice
    totals (one row per partition) give every slice its offset. No step puts
    the whole table into one partition.

    Adds ``position`` (1-based), ``share`` and ``cumulative_share``; shares
    are 0 when the grand total is 0.
    """
    from flowlens.session import shared_dir

    spark = df.sparkSession
    shared_dir(spark)
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    w = Window.partitionBy("_part").orderBy(*order)
    local = (ranged.withColumn("_pos", F.row_number().over(w))
             .withColumn("_cum", F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0))))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    per_part = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_s"))
    offsets = per_part.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_off"),
        F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_s_off"),
        F.sum("_s").over(Window.partitionBy()).alias("_grand"))
    # One offset row per range partition: bounded by the partition count.
    joined = local.join(F.broadcast(offsets), "_part")
    grand = F.col("_grand")
    cumulative = F.col("_cum") + F.col("_s_off")
    return joined.select(
        *df.columns, (F.col("_pos") + F.col("_n_off")).cast("long").alias("position"),
        F.when(grand == 0, F.lit(0.0)).otherwise(F.col(value).cast("double") / grand).alias("share"),
        F.when(grand == 0, F.lit(0.0)).otherwise(cumulative.cast("double") / grand).alias("cumulative_share"))
