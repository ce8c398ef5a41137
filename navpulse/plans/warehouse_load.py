"""The batch load: clean the landed tables, build the star schema, write and expose it."""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from navpulse.operators.cleaning import clean_nav, clean_scheme_performance, clean_transactions
from navpulse.operators.warehouse import STAR_TABLES, Star, conflicting_codes
from navpulse.sources import versions
from navpulse.sources.tables import read_table, table_path


def check_loadable(fund_master: DataFrame, aum: DataFrame) -> None:
    """Fail before anything is written if the fund dimension or the AUM fact cannot load."""
    conflicts = conflicting_codes(fund_master).select("amfi_code").limit(5).collect()
    if conflicts:
        raise ValueError(f"two different fund_master rows share a code: {[r[0] for r in conflicts]}")
    bad_aum = aum.filter(F.col("date").isNull() | F.col("num_schemes").isNull()).limit(1).count()
    if bad_aum:
        raise ValueError("aum_by_fund_house has a row without date or num_schemes")


def warehouse_load(spark: SparkSession, raw_dir: str, out_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """Clean prices, ledger and performance, build and write the star schema, and
    reconcile input against loaded row counts.

    Everything goes into a new version's folder under ``out_dir`` (``cleaned/<name>``
    and ``star/<table>``). Only when all tables are complete does the version
    replace the one before, and the six star tables are registered as temporary views by name; a
    load that stops half-way leaves readers with the old version. The dimensions
    are written first, and facts look their keys up in the written copies.
    ``ledger`` is the cleaned ledger if it is stored already. A rerun on the same input
    gives the same tables, ids included. Returns one row per fact: table_name, input_rows,
    loaded_rows (the difference is rows of codes unknown to the master).
    """
    check_loadable(read_table(spark, raw_dir, "fund_master"), read_table(spark, raw_dir, "aum_by_fund_house"))
    folder = versions.new_folder(out_dir)
    clean_nav(read_table(spark, raw_dir, "nav_history")).write.parquet(f"{folder}/cleaned/clean_nav")
    clean_scheme_performance(read_table(spark, raw_dir, "scheme_performance")).write.parquet(f"{folder}/cleaned/clean_scheme_performance")
    if ledger is None:
        clean_transactions(read_table(spark, raw_dir, "investor_transactions")).write.parquet(f"{folder}/cleaned/clean_transactions")
        ledger = spark.read.parquet(f"{folder}/cleaned/clean_transactions")

    star = Star(
        fund_master=read_table(spark, raw_dir, "fund_master"),
        cleaned_nav=spark.read.parquet(f"{folder}/cleaned/clean_nav"),
        cleaned_transactions=ledger,
        cleaned_performance=spark.read.parquet(f"{folder}/cleaned/clean_scheme_performance"),
        aum_by_fund_house=read_table(spark, raw_dir, "aum_by_fund_house"),
    )
    for name in STAR_TABLES:
        getattr(star, name).write.parquet(f"{folder}/star/{name}")
        # Later tables of this load read the written one.
        star.__dict__[name] = spark.read.parquet(f"{folder}/star/{name}")
    pairs = [
        ("fact_nav", star.cleaned_nav, star.fact_nav),
        ("fact_transactions", star.cleaned_transactions, star.fact_transactions),
        ("fact_performance", star.cleaned_performance, star.fact_performance),
        ("fact_aum", star.aum_by_fund_house, star.fact_aum),
    ]
    rows = [(name, inp.count(), out.count()) for name, inp, out in pairs]
    versions.publish(spark, out_dir, versions.next_number(spark, out_dir), folder)
    for name, table in star.tables().items():
        table.createOrReplaceTempView(name)
    return spark.createDataFrame(rows, "table_name string, input_rows bigint, loaded_rows bigint")


def read_star(spark: SparkSession, out_dir: str) -> Star | None:
    """A :class:`Star` over the latest complete version of a warehouse, or None if there is none yet."""
    version = versions.current(spark, out_dir)
    if not version:
        return None
    return Star.stored({name: spark.read.parquet(f"{version[0].folder}/star/{name}") for name in STAR_TABLES})


WAREHOUSE_INPUTS: tuple[str, ...] = ("fund_master", "nav_history", "investor_transactions", "scheme_performance", "aum_by_fund_house")


def input_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """The files under ``paths`` with their length and modification time.

    Only the file listing is read (the content column of the binary-file source is pruned).
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    return files.select("path", "length", F.col("modificationTime").cast("string").alias("modified"))


def input_snapshot(spark: SparkSession, raw_dir: str, names=WAREHOUSE_INPUTS) -> str:
    """A short fingerprint of the landed input files (paths, sizes, modification times)."""
    files = input_files(spark, [table_path(raw_dir, n) for n in names])
    # Sums of two independent hashes: the same whatever the order, and one row for any number of files.
    sums = [F.sum(F.xxhash64(F.lit(seed), "path", "length", "modified").cast("decimal(38,0)")) for seed in (0, 1)]
    return hashlib.sha256(str(tuple(files.agg(F.count("*"), *sums).first())).encode()).hexdigest()[:20]


def loaded_star(spark: SparkSession, raw_dir: str, base_dir: str, ledger_dir: str) -> Star:
    """The star schema of ``raw_dir`` as written by :func:`warehouse_load`.

    The warehouse is loaded once per input snapshot under ``base_dir/<fingerprint>``
    and then read back, so reports run on the written tables instead of repeating
    the cleaning. ``ledger_dir`` is where :func:`loaded_ledger` keeps the cleaned ledger.
    """
    out = f"{base_dir.rstrip('/')}/{input_snapshot(spark, raw_dir)}"
    with _LOAD_LOCKS.setdefault(out, threading.Lock()):
        star = read_star(spark, out)
        if star is None:
            warehouse_load(spark, raw_dir, out, loaded_ledger(spark, raw_dir, ledger_dir))
            star = read_star(spark, out)
    return star


def loaded_ledger(spark: SparkSession, raw_dir: str, base_dir: str) -> DataFrame:
    """The cleaned ledger alone, written once per snapshot of the landed ledger.

    Ledger reports read this, so they depend on no other landed table, and the warehouse is loaded from it.
    """
    out = f"{base_dir.rstrip('/')}/{input_snapshot(spark, raw_dir, ('investor_transactions',))}"
    with _LOAD_LOCKS.setdefault(out, threading.Lock()):
        version = versions.current(spark, out)
        if version:
            return spark.read.parquet(version[0].folder)
        return versions.write_version(clean_transactions(read_table(spark, raw_dir, "investor_transactions")), out)


# Jobs started from several threads of one process load a snapshot's warehouse once.
_LOAD_LOCKS: dict[str, threading.Lock] = {}
