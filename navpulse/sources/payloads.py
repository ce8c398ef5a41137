"""Landed NAV download bodies: parsing, per-fund landing status and pending funds.

A body is JSON text ``{"meta": ..., "data": [{"date": "dd-MM-yyyy", "nav": "..."}],
"status": ...}``. Validity is decided by Spark's JSON functions, so malformed,
truncated or null bodies never fail a job; they only change a fund's status.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from navpulse.functions.joins import sized_broadcast
from navpulse.functions.parsing import parse_date, parse_number

ENTRY_SCHEMA = "date string, nav string"
PAYLOAD_DATE_FORMAT = "dd-MM-yyyy"
LEAD_FUND = "100001"


def is_valid_json(body: Column) -> Column:
    """True when the whole text is one well-formed JSON value, with nothing after it."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))


def is_valid_json_object(body: Column) -> Column:
    """True when the whole text is a well-formed JSON object."""
    return is_valid_json(body) & F.json_object_keys(body).isNotNull()


def data_list(body: Column) -> Column:
    """The entries of the top-level ``data`` list as JSON texts; null when ``data`` is missing or no list."""
    return F.from_json(body, "data array<string>").data


def data_list_length(body: Column) -> Column:
    """Length of the top-level ``data`` list, null when there is none (or the body is invalid)."""
    entries = data_list(body)
    return F.when(entries.isNotNull(), F.size(entries))


def parse_nav_payloads(payloads: DataFrame, date_format: str = PAYLOAD_DATE_FORMAT) -> DataFrame:
    """One row per entry of each valid body's ``data`` list.

    Dates are read as ``date_format`` and prices as numbers; an entry that does not
    parse, or is no object at all, keeps its row with nulls. Entries are not de-duplicated.
    """
    landed = payloads.filter(is_valid_json_object(F.col("body")))
    texts = landed.select("fetch_id", "amfi_code", "fetched_at", F.explode(data_list(F.col("body"))).alias("_text"))
    entries = texts.withColumn("_e", F.from_json("_text", ENTRY_SCHEMA))
    return entries.select(
        "fetch_id",
        "amfi_code",
        "fetched_at",
        parse_date(F.col("_e.date"), date_format).alias("nav_date"),
        parse_number(F.col("_e.nav")).alias("nav"),
    )


def payload_status(payloads: DataFrame) -> DataFrame:
    """Status of every body: saved (with its entry count), no_data or error."""
    body = F.col("body")
    valid = is_valid_json(body)
    length = data_list_length(body)
    status = F.when(body.isNull() | ~valid, "error").when(length.isNull(), "no_data").otherwise("saved")
    return payloads.select(
        "fetch_id", "amfi_code", "fetched_at", status.alias("status"), F.when(valid, length).cast("int").alias("rows")
    )


def latest_fetches(payloads: DataFrame) -> DataFrame:
    """The latest fetch of each fund (largest fetched_at, then fetch_id).

    Only (fund, fetch key) pairs are aggregated; the bodies are picked up by a
    semi-join against the one-id-per-fund list, broadcast when its checked size
    allows, so large bodies are neither aggregated nor shuffled.
    """
    key = F.struct("fetched_at", "fetch_id")
    latest = payloads.groupBy("amfi_code").agg(F.max(key).alias("_k")).select(F.col("_k.fetch_id").alias("fetch_id"))
    return payloads.join(sized_broadcast(latest), "fetch_id", "left_semi")


def pending_schemes(fund_master: DataFrame, payloads: DataFrame, lead: str = LEAD_FUND) -> DataFrame:
    """Master funds without a landed (valid, non-empty) price list, plus the lead fund.

    Codes compare as exact text. The lead fund is always listed, as 'refresh'.
    """
    wanted = fund_master.select("amfi_code").filter(F.col("amfi_code").isNotNull()).distinct()
    landed = payloads.filter(is_valid_json(F.col("body")) & (data_list_length(F.col("body")) > 0)).select("amfi_code").distinct()
    missing = wanted.join(landed, "amfi_code", "left_anti").filter(F.col("amfi_code") != lead)
    spark = fund_master.sparkSession
    refresh = spark.createDataFrame([(lead, "refresh")], "amfi_code string, reason string")
    return missing.select("amfi_code", F.lit("missing").alias("reason")).unionByName(refresh)


def _read_landed(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per fund and run that saved it; ``run`` sorts by time."""
    schema = "amfi_code string, rows int, run string"
    try:
        return spark.read.schema(schema).parquet(f"{out_dir}/landed")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def landed_prices(spark: SparkSession, out_dir: str) -> DataFrame:
    """Prices as landed by each fund's latest run: amfi_code, date, nav."""
    latest = _read_landed(spark, out_dir).groupBy("amfi_code").agg(F.max("run").alias("run"))
    prices = spark.read.schema("date date, nav double, run string, amfi_code string").parquet(f"{out_dir}/prices")
    return prices.join(latest, ["amfi_code", "run"], "left_semi").select("amfi_code", "date", "nav")


def nav_payload_ingest(
    spark: SparkSession,
    payloads: DataFrame,
    out_dir: str,
    lead: str = LEAD_FUND,
    date_format: str = PAYLOAD_DATE_FORMAT,
) -> DataFrame:
    """Land each fund's latest download under ``out_dir`` and report a status per fund.

    saved (rows = list length), no_data or error come from the latest body; a fund
    saved by an earlier run, an empty list included, is reported 'exists' and
    skipped, except the lead fund, which is always landed again. A bad body only
    affects its own fund.

    Each run writes ``prices/run=<run>/amfi_code=<code>`` and then lists what it saved
    in ``landed``. Nothing is overwritten: ``landed_prices`` reads each fund's latest
    listed run, so a run that stops half-way changes nothing, and a lead fund whose
    refresh fails keeps its prices.
    """
    run = f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    latest = latest_fetches(payloads)
    status = payload_status(latest).select("amfi_code", "status", "rows")
    already = _read_landed(spark, out_dir).filter(F.col("amfi_code") != lead).select("amfi_code", F.lit(True).alias("_landed")).distinct()
    report = status.join(already, "amfi_code", "left").select(
        "amfi_code",
        F.when(F.col("_landed"), F.lit("exists")).otherwise(F.col("status")).alias("status"),
        F.when(F.col("_landed"), F.lit(None)).otherwise(F.col("rows")).cast("int").alias("rows"),
    )
    report.write.parquet(f"{out_dir}/reports/{run}")
    report = spark.read.schema(report.schema).parquet(f"{out_dir}/reports/{run}")

    saved = report.filter(F.col("status") == "saved")
    entries = parse_nav_payloads(latest.join(saved, "amfi_code", "left_semi"), date_format)
    prices = entries.select("amfi_code", F.col("nav_date").alias("date"), "nav").repartition("amfi_code")
    prices.write.partitionBy("amfi_code").parquet(f"{out_dir}/prices/run={run}")
    saved.select("amfi_code", "rows", F.lit(run).alias("run")).write.mode("append").parquet(f"{out_dir}/landed")
    return report
