"""Consecutive numbers over a whole table, without passing it through one task."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from navpulse.sources.tables import work_dir

# monotonically_increasing_id holds the partition above these bits and the row below.
_ROW_BITS = 33


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored under the session's shared checkpoint location."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(work_dir(df.sparkSession))
    return df.checkpoint()


def stored_copy(df: DataFrame) -> DataFrame:
    """As :func:`reliable_checkpoint`, in Parquet: a fraction of the space for wide rows of repetitive text."""
    path = work_dir(df.sparkSession, "copies", uuid.uuid4().hex)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    name: str,
    within: Sequence[str] = (),
    total: str | None = None,
    keep: Callable[[DataFrame], DataFrame] = reliable_checkpoint,
) -> DataFrame:
    """Add ``name``: each row's number, from 1, in ``order``; per group of ``within`` if given.

    Rows are dealt out by ranges of the order and sorted there. A row's number is its
    place in its range plus the rows of the group in earlier ranges, so neither the
    table nor a large group meets in one task. Rows equal in the whole order are
    numbered in any order. ``total`` names a column for the number of rows of the
    group. ``keep`` stores the sorted rows where executors can read them again,
    since a second sort could draw other ranges.
    """
    keys = [F.col(c).asc_nulls_first() for c in within] + list(order)
    ranged = keep(df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("__at", F.monotonically_increasing_id()))
    part = F.shiftright("__at", _ROW_BITS)
    found = ranged.groupBy(part.alias("__part"), *within).agg(F.min("__at").alias("__first"), F.count("*").alias("__n"))
    # One row per range and group that meet: as many as ranges and groups together.
    if within:
        groups = Window.partitionBy(*within)
        starts = found.withColumns({"__before": F.sum("__n").over(groups.orderBy("__part")) - F.col("__n"), "__total": F.sum("__n").over(groups)})
    else:
        parts = Window.orderBy("__part")
        starts = found.withColumns({"__before": F.sum("__n").over(parts) - F.col("__n"), "__total": F.sum("__n").over(parts.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))})
    starts = starts.select("__part", *[F.col(c).alias(f"__g{i}") for i, c in enumerate(within)], "__first", "__before", "__total")
    if not within:
        # One row per range. Without the hint the numbered rows could be shuffled a second time.
        starts = F.broadcast(starts)
    fits = part == F.col("__part")
    for i, c in enumerate(within):
        fits = fits & F.col(c).eqNullSafe(F.col(f"__g{i}"))
    number = (F.col("__at") - F.col("__first") + F.col("__before") + 1).alias(name)
    totals = [F.col("__total").alias(total)] if total else []
    return ranged.join(starts, fits).select(*[f"`{c}`" for c in df.columns], number, *totals)
