"""Exact quantiles per group without holding a group in one task.

Values are counted per (group, value), range-partitioned by (group, value) and
checkpointed, so every partition holds a contiguous slice of each group's
sorted values. Per-partition counts (a table of groups x partitions) give each
partition's first and last rank; the target ranks are located in at most two
partitions per quantile, and only those partitions are ranked row by row. A
group holding a third of all rows is spread over many partitions like any other
data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(
    df: DataFrame,
    group: str,
    value: str,
    probabilities: Sequence[float],
    names: Sequence[str] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Linearly interpolated quantiles of ``value`` per ``group``.

    Quantile p of n sorted values is interpolated at position (n - 1) p, counting
    from 0 (the same rule as Spark's ``percentile``). Null values are ignored.
    Returns one row per group with one column per probability (``names``, or
    ``q0``, ``q1``, ...).
    """
    spark = df.sparkSession
    names = list(names or [f"q{i}" for i in range(len(probabilities))])
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    counts = df.filter(F.col(value).isNotNull()).groupBy(group, value).agg(F.count("*").alias("_n"))
    ranged = (
        counts.repartitionByRange(parts, group, value)
        .withColumn("_part", F.spark_partition_id())
        .checkpoint(eager=True)
    )

    order = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, 0)
    spans = (
        ranged.groupBy(group, "_part")
        .agg(F.sum("_n").alias("_cnt"))
        .withColumn("_end", F.sum("_cnt").over(order))
        .withColumn("_start", F.col("_end") - F.col("_cnt"))
    )
    totals = spans.groupBy(group).agg(F.max("_end").alias("_total"))

    wanted = F.array(
        *[F.struct(F.lit(i).alias("_q"), F.lit(float(p)).alias("_p")) for i, p in enumerate(probabilities)]
    )
    targets = totals.select(group, "_total", F.inline(wanted))
    targets = targets.withColumn("_pos", (F.col("_total") - 1) * F.col("_p"))
    ranks = targets.select(
        group,
        "_q",
        "_pos",
        F.inline(
            F.array(
                F.struct(F.lit("lo").alias("_side"), F.floor("_pos").cast("long").alias("_rank")),
                F.struct(F.lit("hi").alias("_side"), F.ceil("_pos").cast("long").alias("_rank")),
            )
        ),
    )
    located = ranks.join(spans, group).filter((F.col("_rank") >= F.col("_start")) & (F.col("_rank") < F.col("_end")))
    located = located.select(group, "_part", "_q", "_pos", "_side", (F.col("_rank") - F.col("_start")).alias("_offset"))

    needed = located.select(group, "_part").distinct()
    within = Window.partitionBy(group, "_part").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked_rows = (
        ranged.join(F.broadcast(needed), [group, "_part"], "left_semi")
        .withColumn("_cend", F.sum("_n").over(within))
        .withColumn("_cstart", F.col("_cend") - F.col("_n"))
    )
    picked = ranked_rows.join(F.broadcast(located), [group, "_part"]).filter(
        (F.col("_offset") >= F.col("_cstart")) & (F.col("_offset") < F.col("_cend"))
    )
    sides = picked.groupBy(group, "_q", "_pos").agg(
        F.max(F.when(F.col("_side") == "lo", F.col(value))).alias("_lo"),
        F.max(F.when(F.col("_side") == "hi", F.col(value))).alias("_hi"),
    )
    interpolated = sides.select(
        group,
        "_q",
        (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * (F.col("_pos") - F.floor("_pos"))).alias("_v"),
    )
    return interpolated.groupBy(group).agg(
        *[F.max(F.when(F.col("_q") == i, F.col("_v"))).alias(n) for i, n in enumerate(names)]
    )
