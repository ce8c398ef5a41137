"""Distributed numbering gives what a window over all rows would."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from navpulse.functions.numbering import number_rows


def test_numbers_equal_a_window(spark):
    rows = spark.range(5000).select("id", (F.col("id") * 7919 % 5003).alias("value"), F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 7 > 0, F.concat(F.lit("g"), F.col("id") % 40)).alias("kind"))
    numbered = number_rows(rows, [F.col("value").desc()], "n")
    everything = Window.orderBy(F.desc("value"))
    assert numbered.where("n is null").count() == 0
    assert {(r.id, r.n) for r in numbered.collect()} == {(r.id, r.n) for r in rows.select("id", F.row_number().over(everything).alias("n")).collect()}
    grouped = number_rows(rows, [F.col("value")], "n", within=["kind"], total="size")
    kinds = Window.partitionBy("kind")
    expected = rows.select("id", F.row_number().over(kinds.orderBy("value")).alias("n"), F.count("*").over(kinds).alias("size"))
    assert {tuple(r) for r in grouped.select("id", "n", "size").collect()} == {tuple(r) for r in expected.collect()}


def test_empty_and_equal_rows(spark):
    assert number_rows(spark.range(0), [F.col("id")], "n").count() == 0
    same = spark.range(100).select(F.lit(None).cast("string").alias("key"))
    assert sorted(r.n for r in number_rows(same, [F.col("key")], "n").collect()) == list(range(1, 101))
