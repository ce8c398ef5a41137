"""A cleaned daily price store that grows by each batch's new days.

Every batch writes a part of its own with four tables: ``prices`` (the winning
price rows it brought), ``days`` (calendar days after a fund's last stored one),
``corrections`` (stored or earlier days whose price has changed) and ``heads``
(each touched fund's last price). Stored history is read only where prices
arrive late, and rewritten only when parts are merged now and then.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from navpulse.functions.numbering import reliable_checkpoint
from navpulse.operators.cleaning import dedupe_nav, validate_nav
from navpulse.sources import versions
from navpulse.streaming.stores import read_stream, run_stream

PRICES = "amfi_code string, date date, nav double, line_no bigint"
DAYS = "amfi_code string, date date, nav double, batch bigint"
MERGE_AFTER = 32


class PriceLog:
    """The published parts of a store at one moment."""

    def __init__(self, spark: SparkSession, store_dir: str):
        self.spark, self.lines = spark, versions.current(spark, store_dir)

    def _read(self, table: str, schema: str) -> DataFrame:
        paths = [f"{line.folder}/{table}" for line in self.lines]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def prices(self) -> DataFrame:
        """Price rows that won when they arrived; an earlier source line may have replaced some since."""
        return self._read("prices", PRICES)

    def heads(self) -> DataFrame:
        """The last price row of each fund."""
        latest = self._read("heads", f"{PRICES}, batch bigint").groupBy("amfi_code").agg(F.max_by(F.struct("date", "nav", "line_no"), "batch").alias("head"))
        return latest.select("amfi_code", "head.*")

    def days(self) -> DataFrame:
        """One row per fund and calendar day: the days as appended, the latest correction before them."""
        corrected = self._read("corrections", DAYS).groupBy("amfi_code", "date").agg(F.max_by("nav", "batch").alias("nav"))
        appended = self._read("days", DAYS).drop("batch")
        return appended.join(corrected, ["amfi_code", "date"], "left_anti").unionByName(corrected)


def _with_history(log: PriceLog, arrived: DataFrame) -> DataFrame:
    """Arrived rows (``new``) with the stored rows that can stand beside them.

    A fund's last row is enough for prices after it. Only for late prices is the
    history read, from the earliest late day on.
    """
    heads = reliable_checkpoint(log.heads())
    known = heads.join(arrived.select("amfi_code").distinct(), "amfi_code", "left_semi")
    ends = heads.select("amfi_code", F.col("date").alias("last_date"))
    late = arrived.join(ends, "amfi_code").where("date <= last_date").groupBy("amfi_code").agg(F.min("date").alias("since"))
    earliest = late.agg(F.min("since")).first()[0]
    if earliest is not None:
        known = known.unionByName(log.prices().where(F.col("date") >= F.lit(earliest)).join(late, "amfi_code").where("date >= since").drop("since"))
    rows = arrived.withColumn("new", F.lit(True)).unionByName(known.withColumn("new", F.lit(False)))
    return rows.join(ends, "amfi_code", "left")


def _changes(rows: DataFrame) -> DataFrame:
    """Winning rows with the days, from ``start`` to ``end``, to which they newly give their price."""
    by_date = Window.partitionBy("amfi_code").orderBy("date", "line_no", "new")
    winners = rows.withColumn("before", F.lag("date").over(by_date)).where("before IS NULL OR before <> date").drop("before")
    following = F.lead("date").over(Window.partitionBy("amfi_code").orderBy("date"))
    until = winners.withColumn("following", following)
    is_last = F.col("following").isNull()
    end = F.coalesce(F.date_sub("following", 1), F.col("date"))
    # A stored last row only fills the gap up to the next price.
    start = F.when(F.col("new"), F.col("date")).when((F.col("date") == F.col("last_date")) & (end > F.col("date")), F.date_add("date", 1))
    return until.select("amfi_code", "date", "nav", "line_no", "new", "last_date", start.alias("start"), end.alias("end"), is_last.alias("is_last"))


def price_appender(store_dir: str, merge_after: int = MERGE_AFTER) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler that adds a batch's prices to the store; a replayed batch changes nothing."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if not versions.published(spark, store_dir).where((F.col("number") == batch_id) & ~F.col("whole")).isEmpty():
            return
        arrived = reliable_checkpoint(dedupe_nav(validate_nav(batch)))
        changes = reliable_checkpoint(_changes(_with_history(PriceLog(spark, store_dir), arrived)))
        part, number = versions.new_folder(store_dir), F.lit(batch_id).cast("long").alias("batch")
        filled = changes.where("start IS NOT NULL").select("amfi_code", F.explode(F.sequence("start", "end")).alias("date"), "nav", "last_date", number)
        is_later = F.col("last_date").isNull() | (F.col("date") > F.col("last_date"))
        filled.where(is_later).drop("last_date").write.parquet(f"{part}/days")
        filled.where(~is_later).drop("last_date").write.parquet(f"{part}/corrections")
        changes.where("new").select("amfi_code", "date", "nav", "line_no").sortWithinPartitions("date").write.parquet(f"{part}/prices")
        changes.where("new AND is_last").select("amfi_code", "date", "nav", "line_no", number).write.parquet(f"{part}/heads")
        versions.publish(spark, store_dir, batch_id, part, whole=False)
        merge_parts(spark, store_dir, merge_after)

    return handle


def merge_parts(spark: SparkSession, store_dir: str, at_least: int = 2) -> bool:
    """Merge all parts into one if there are ``at_least`` that many; readers see the same rows before and after."""
    log = PriceLog(spark, store_dir)
    if len(log.lines) < at_least:
        return False
    part, last = versions.new_folder(store_dir), log.lines[-1].number
    number = F.lit(last).cast("long").alias("batch")
    log.days().select("*", number).write.parquet(f"{part}/days")
    spark.createDataFrame([], DAYS).write.parquet(f"{part}/corrections")
    dedupe_nav(log.prices()).sortWithinPartitions("date").write.parquet(f"{part}/prices")
    log.heads().select("*", number).write.parquet(f"{part}/heads")
    versions.publish(spark, store_dir, last, part)
    return True


def nav_store_append(
    spark: SparkSession,
    source_dir: str,
    pattern: str,
    store_dir: str,
    max_files_per_trigger: int | None = None,
    merge_after: int = MERGE_AFTER,
) -> DataFrame:
    """Add all price rows that have landed since the last call, and return the store's days.

    The result equals cleaning the whole history at once, in whatever order and
    batches its rows arrive. Progress is kept in ``store_dir`` too.
    """
    stream = read_stream(spark, source_dir, pattern, max_files_per_trigger)
    run_stream(stream, price_appender(store_dir, merge_after), f"{store_dir}/progress")
    return PriceLog(spark, store_dir).days()
