"""Header-CSV datasets in a landing folder: manifest, typed reads and exports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Cell texts that mean "missing" in landed CSV files.
NULL_TOKENS: tuple[str, ...] = tuple(
    ["", *"#N/A,#N/A N/A,#NA,-1.#IND,-1.#QNAN,-NaN,-nan,1.#IND,1.#QNAN,<NA>,N/A,NA,NULL,NaN,None,n/a,nan,null".split(",")]
)
# Cells may hold line breaks, so one task reads a whole file; written files are kept short for it.
ROWS_PER_FILE = 500_000
# Quotes are doubled inside cells and white space is kept, so every text survives a round trip.
CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_dataset(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Read a header CSV with every column as text, map null tokens to null, then cast.

    Columns are cast with ``try_cast`` against ``schema`` (a DDL string or StructType),
    so a bad value becomes null instead of failing the read. Cells may hold line
    breaks; each file is therefore read by one task.
    """
    raw = spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path)
    cleaned = raw.select(
        *[F.when(F.col(c).isin(*null_tokens), F.lit(None)).otherwise(F.col(c)).alias(c) for c in raw.columns]
    )
    if schema is None:
        return cleaned
    st = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    cols = []
    for field in st.fields:
        if field.name in cleaned.columns:
            value = F.col(field.name).try_cast(field.dataType)
            if field.dataType.simpleString() == "double":
                value = F.nanvl(value, F.lit(None).cast("double"))
            cols.append(value.alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return cleaned.select(*cols)


def dataset_manifest(
    spark: SparkSession,
    landing_dir: str,
    expected: Sequence[str],
    suffix: str = ".parquet",
    reader: str = "parquet",
) -> DataFrame:
    """Mark each expected dataset available, missing or unreadable in a landing folder.

    The folder listing is a ``binaryFile`` scan of paths and lengths only (the
    content column is pruned). Each available dataset's schema is then read; a
    failure is recorded as 'unreadable' with its message and does not stop the rest.
    """
    spark_expected = spark.createDataFrame([(n, f"{n}{suffix}") for n in expected], "dataset string, file_name string")
    try:
        listing = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", "true")
            .load(landing_dir)
            .select("path", "length")
        )
    except Exception:
        listing = spark.createDataFrame([], "path string, length bigint")
    top = F.element_at(F.split(F.regexp_replace("path", r"/+$", ""), "/"), -1)
    parent = F.element_at(F.split(F.regexp_replace("path", r"/+$", ""), "/"), -2)
    files = listing.select(
        F.when(parent.endswith(suffix), parent).otherwise(top).alias("file_name"), "length"
    )
    sizes = files.groupBy("file_name").agg(F.sum("length").alias("bytes"), F.count("*").alias("files"))
    joined = spark_expected.join(sizes, "file_name", "left").orderBy("dataset")

    readable: dict[str, str | None] = {}
    for row in joined.filter(F.col("files").isNotNull()).select("dataset", "file_name").collect():
        try:
            getattr(spark.read, reader)(f"{landing_dir.rstrip('/')}/{row.file_name}").schema
            readable[row.dataset] = None
        except Exception as exc:
            readable[row.dataset] = str(exc).splitlines()[0][:200]
    problems = spark.createDataFrame(
        [(k, v) for k, v in readable.items() if v is not None] or [("", None)], "dataset string, error string"
    )
    out = joined.join(problems, "dataset", "left")
    status = (
        F.when(F.col("files").isNull(), "missing").when(F.col("error").isNotNull(), "unreadable").otherwise("available")
    )
    return out.select("dataset", "file_name", status.alias("status"), F.col("bytes").cast("long"), "error").orderBy("dataset")


def write_csv(df: DataFrame, path: str, partition_by: Sequence[str] = (), rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write header CSV in files of bounded length, replacing all earlier output, partitions that ``df`` lacks included."""
    writer = df.write.mode("overwrite").options(**CSV_OPTIONS, maxRecordsPerFile=rows_per_file)
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*partition_by)
    writer.csv(path)


def write_cleaned_exports(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    out_dir: str,
    per_fund: DataFrame | None = None,
) -> DataFrame:
    """Export cleaned tables as header CSV folders (and downloaded prices per fund),
    replacing earlier output, and report what was written, read back from disk."""
    rows = []
    for name, df in tables.items():
        path = f"{out_dir.rstrip('/')}/{name}"
        write_csv(df, path)
        rows.append((name, path))
    if per_fund is not None:
        path = f"{out_dir.rstrip('/')}/downloaded_nav"
        write_csv(per_fund.repartition("amfi_code"), path, ("amfi_code",))
        rows.append(("downloaded_nav", path))
    parts = [
        spark.read.options(**CSV_OPTIONS, multiLine=True).csv(path).agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("export"), F.lit(path).alias("path"), "rows"
        )
        for name, path in rows
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
