"""Incrementally maintained stores fed by Structured Streaming.

Each stream reads landed files with ``readStream``, keeps its progress in a
checkpoint folder and writes with ``foreachBatch``. A batch writes only its own
``batch_id`` partition, and a merge reads only those of earlier batches, so a
batch replayed after a failure or restart neither loses nor doubles rows, and a
crash while writing leaves all earlier data in place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from navpulse.operators.cleaning import (
    classify_transactions,
    cleaned_from_classified,
    dedupe_nav,
    fill_calendar,
    quarantine_from_classified,
    validate_nav,
)
from navpulse.operators.reports import money_sum
from navpulse.sources.payloads import parse_nav_payloads


def read_stream(
    spark: SparkSession, source_dir: str, pattern: str = "*.parquet", max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream over the landed Parquet files in ``source_dir`` whose names match ``pattern``.

    A table may also have landed as a folder of that name with its files inside. The
    schema is taken from the files there now; new files landing later are picked up by the next trigger.
    """
    # The braces make Spark look the name up as a pattern, which may match files and folders alike.
    landed = f"{source_dir.rstrip('/')}/{{{pattern}}}"
    reader = spark.readStream.schema(spark.read.parquet(landed).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landed)


def _read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A store read with its declared schema (so partition values such as fund codes
    stay text), or an empty frame before the first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's partition of a store, replacing it if the batch is replayed."""
    (
        df.withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def _merged_store(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """A merged store's current rows, or those it had ``before`` a batch.

    Each batch writes the funds it touched in full, so a fund's rows are those of
    the latest batch that has it.
    """
    rows = _read_or_empty(spark, path, f"{schema}, batch_id bigint")
    if before is not None:
        rows = rows.where(F.col("batch_id") < before)
    latest = rows.groupBy("amfi_code").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(latest, ["amfi_code", "batch_id"], "left_semi").drop("batch_id")


def run_stream(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    available_now: bool = True,
) -> StreamingQuery:
    """Start a foreachBatch query; with ``available_now`` it processes what has landed and stops."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- NAV store

DEDUPED_SCHEMA = "amfi_code string, date date, nav double, line_no bigint"
DAILY_SCHEMA = "amfi_code string, date date, nav double"


def nav_batch_merger(store_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler keeping ``store_dir/deduped`` and ``store_dir/daily`` current.

    Valid rows of the batch are merged with the stored de-duplicated rows of the
    funds they touch (smallest line wins), and those funds are written to the
    batch's partition of both the de-duplicated and the calendar-filled store.
    """
    deduped_path = f"{store_dir}/deduped"
    daily_path = f"{store_dir}/daily"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        valid = validate_nav(batch)
        funds = valid.select("amfi_code").distinct()
        stored = _merged_store(spark, deduped_path, DEDUPED_SCHEMA, batch_id).join(funds, "amfi_code", "left_semi")
        merged = dedupe_nav(stored.unionByName(valid)).checkpoint(eager=True)
        if merged.isEmpty():
            return
        _write_batch(merged, deduped_path, batch_id)
        _write_batch(fill_calendar(merged), daily_path, batch_id)

    return handle


def nav_stream_clean(
    spark: SparkSession,
    source_dir: str,
    pattern: str,
    store_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep a cleaned daily NAV store current from a stream of landed price rows.

    Returns the store after everything that has landed is processed: one row per
    fund and calendar day (amfi_code, date, nav).
    """
    stream = read_stream(spark, source_dir, pattern, max_files_per_trigger)
    run_stream(stream, nav_batch_merger(store_dir), checkpoint)
    return _merged_store(spark, f"{store_dir}/daily", DAILY_SCHEMA).select("amfi_code", "date", "nav")


# ---------------------------------------------------------------- ledger store


def ledger_batch_writer(store_dir: str, quarantine_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler appending a batch's clean rows and rejects.

    Each batch lands in its own ``batch_id`` partition, replaced if the batch is
    replayed, which makes the append exactly-once.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        classified = classify_transactions(batch).checkpoint(eager=True)
        _write_batch(cleaned_from_classified(classified), store_dir, batch_id)
        raw_cols = [c for c in batch.columns]
        _write_batch(quarantine_from_classified(classified, raw_cols), quarantine_dir, batch_id)

    return handle


def transaction_stream_load(
    spark: SparkSession,
    source_dir: str,
    pattern: str,
    store_dir: str,
    quarantine_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Clean ledger rows as they land into a transaction store and a quarantine.

    Returns the transaction store (the 13 cleaned ledger columns).
    """
    stream = read_stream(spark, source_dir, pattern, max_files_per_trigger)
    run_stream(stream, ledger_batch_writer(store_dir, quarantine_dir), checkpoint)
    return spark.read.parquet(store_dir).drop("batch_id")


def transaction_daily_totals_stream(
    spark: SparkSession,
    source_dir: str,
    pattern: str,
    store_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running count and amount per transaction date and type, late rows included.

    A stateful streaming aggregation (state kept in the checkpoint) emits the
    complete, bounded table of (date, type) totals each batch; the store is
    replaced with it, so a late row updates its own date's totals.
    """
    stream = read_stream(spark, source_dir, pattern, max_files_per_trigger)
    cleaned = cleaned_from_classified(classify_transactions(stream))
    totals = cleaned.groupBy("transaction_date", "transaction_type").agg(
        F.count("*").alias("tx_count"), money_sum("amount_inr").alias("total_amount")
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(store_dir)

    run_stream(totals, handle, checkpoint, output_mode="complete")
    return spark.read.parquet(store_dir)


# ---------------------------------------------------------------- downloaded prices

PAYLOAD_STORE_SCHEMA = "amfi_code string, nav_date date, nav double, fetch_id bigint, fetched_at timestamp"


def latest_payload_prices(entries: DataFrame) -> DataFrame:
    """One row per (fund, date): the entry of the latest fetch (fetched_at, then fetch_id)."""
    usable = entries.filter(F.col("nav_date").isNotNull() & F.col("nav").isNotNull())
    key = F.struct("fetched_at", "fetch_id")
    picked = usable.groupBy("amfi_code", "nav_date").agg(
        F.max_by(F.struct("nav", "fetch_id", "fetched_at"), key).alias("_p")
    )
    return picked.select("amfi_code", "nav_date", "_p.nav", "_p.fetch_id", "_p.fetched_at")


def payload_batch_merger(store_dir: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch handler upserting a batch's price entries into the store by (fund, date)."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = latest_payload_prices(parse_nav_payloads(batch))
        funds = fresh.select("amfi_code").distinct()
        stored = _merged_store(spark, store_dir, PAYLOAD_STORE_SCHEMA, batch_id).join(funds, "amfi_code", "left_semi")
        merged = latest_payload_prices(stored.unionByName(fresh, allowMissingColumns=False)).checkpoint(eager=True)
        if merged.isEmpty():
            return
        _write_batch(merged, store_dir, batch_id)

    return handle


def nav_payload_stream_upsert(
    spark: SparkSession,
    source_dir: str,
    pattern: str,
    store_dir: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Upsert downloaded price entries into a store keyed by (fund, date); latest fetch wins."""
    stream = read_stream(spark, source_dir, pattern, max_files_per_trigger)
    run_stream(stream, payload_batch_merger(store_dir), checkpoint)
    return _merged_store(spark, store_dir, PAYLOAD_STORE_SCHEMA).select("amfi_code", "nav_date", "nav", "fetch_id")
