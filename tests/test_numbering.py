from pyspark.sql import functions as F

from outagelink.operators.numbering import number_rows, number_rows_by_dense_key
from outagelink.operators.seeds import number_seeds

from helpers import address, addresses_df


def _ids(df, col):
    return sorted(r[col] for r in df.select(col).collect())


def test_gapless_and_in_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), F.lit("x").alias("v"))
    out = number_rows(df.repartition(13), ["k"], "n", num_partitions=6)
    rows = out.select("k", "n").collect()
    assert sorted(r["n"] for r in rows) == list(range(1, 5001))
    assert all(r["n"] == r["k"] + 1 for r in rows)


def test_independent_of_partitioning(spark):
    df = spark.range(0, 3000).select((F.col("id") % 97).alias("a"), (F.col("id") % 89).alias("b"), "id")
    one = {r["id"]: r["n"] for r in number_rows(df.coalesce(1), ["a", "b", "id"], "n", num_partitions=3).collect()}
    many = {r["id"]: r["n"] for r in number_rows(df.repartition(17), ["a", "b", "id"], "n", num_partitions=11).collect()}
    assert one == many


def test_hot_group_of_copies_is_split_and_consecutive(spark):
    # A third of the rows are exact copies of one row.
    copies = spark.range(0, 3000).select(F.lit(500).alias("k"))
    rest = spark.range(0, 6000).select((F.col("id") + F.when(F.col("id") >= 500, 1).otherwise(0)).alias("k"))
    df = copies.unionByName(rest).repartition(9)
    out = number_rows(df, ["k"], "n", num_partitions=8)
    rows = out.collect()
    assert sorted(r["n"] for r in rows) == list(range(1, 9001))
    hot = sorted(r["n"] for r in rows if r["k"] == 500)
    assert hot == list(range(hot[0], hot[0] + 3000))
    per_partition = out.groupBy(F.spark_partition_id()).count().collect()
    assert max(r["count"] for r in per_partition) < 3000


def test_dense_key_numbering(spark):
    rows = [(s, p) for s in range(1, 400) for p in range(s % 4)]
    df = spark.createDataFrame(rows, "seed_id long, pos int").repartition(7)
    out = number_rows_by_dense_key(df, "seed_id", 399, ["pos"], "id", start=11, num_partitions=5).collect()
    expected = {key: i + 11 for i, key in enumerate(sorted(rows))}
    assert {(r["seed_id"], r["pos"]): r["id"] for r in out} == expected


def test_seed_order_display_address_then_columns(spark):
    rows = [
        address(3, full="12 oak st"),
        address(1, full="12 OAK ST", city="Alamo"),
        address(2, full="10 Elm", city=None),
        address(4, full=None),
        address(5, full="12 Oak St", unit="2"),
        address(1, full="12 OAK ST", city="Alamo"),  # exact repeat
    ]
    got = [(r["seed_id"], r["address_id"]) for r in number_seeds(addresses_df(spark, rows)).orderBy("seed_id").collect()]
    # Ties on upper(full_address) fall to the columns in table order; full_address
    # compares by code point, so "12 OAK ST" precedes "12 oak st".
    assert got == [(1, 4), (2, 2), (3, 1), (4, 1), (5, 3), (6, 5)]
