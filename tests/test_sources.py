import os

import pytest
from pyspark.sql import functions as F

from helpers import RUN_TS, address, addresses_df
from outagelink.sources.sinks import TableStore
from outagelink.sources.tables import SchemaMismatch, read_addresses, read_table, table_path


def test_read_addresses_declared_schema(spark, data_dir):
    df = read_addresses(spark, table_path(os.path.join(data_dir, "sf0.001"), "addresses"))
    assert df.columns[0] == "address_id" and df.columns[-2:] == ["latitude", "longitude"]
    assert df.schema["latitude"].dataType.simpleString() == "decimal(38,8)"


def test_read_fails_on_missing_or_retyped_column(spark, scratch_dir):
    bad = spark.createDataFrame([(1, "x")], "address_id long, city string")
    bad.write.parquet(os.path.join(scratch_dir, "missing.parquet"))
    with pytest.raises(SchemaMismatch, match="missing column"):
        read_addresses(spark, os.path.join(scratch_dir, "missing.parquet"))
    retyped = spark.createDataFrame([(1,)], "attempt long").select(
        F.lit("k").alias("lookup_key"), F.col("attempt"), F.lit(None).cast("timestamp_ntz").alias("fetched_at"),
        F.lit(None).cast("string").alias("body"))
    retyped.write.parquet(os.path.join(scratch_dir, "status_responses.parquet"))
    with pytest.raises(SchemaMismatch, match="attempt"):
        read_table(spark, scratch_dir, "status_responses")


@pytest.mark.parametrize("lacking", ["city", "address_id", "latitude"])
@pytest.mark.parametrize("whole_first", [True, False])
def test_one_file_without_a_column_fails_the_read(spark, scratch_dir, lacking, whole_first):
    whole = addresses_df(spark, [address(1), address(2, city=None)]).coalesce(1)
    folder = os.path.join(scratch_dir, "addresses.parquet")
    for part in [whole, whole.drop(lacking)] if whole_first else [whole.drop(lacking), whole]:
        part.write.mode("append").parquet(folder)
    with pytest.raises(SchemaMismatch, match=f"missing column {lacking}"):
        read_addresses(spark, folder)
    good = os.path.join(scratch_dir, "good.parquet")
    whole.write.parquet(good), whole.write.mode("append").parquet(good)
    assert read_addresses(spark, good).count() == 4


def test_table_store_versions_and_append(spark, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    first = store.overwrite(spark.range(3).withColumnRenamed("id", "account_id"), "accounts")
    assert sorted(r[0] for r in first.collect()) == [0, 1, 2]
    # Overwriting from a plan that reads the current version is safe: it writes a new version.
    second = store.overwrite(first.withColumn("account_id", F.col("account_id") + 10), "accounts")
    assert sorted(r[0] for r in second.collect()) == [10, 11, 12]
    appended = store.append(spark.range(20, 22).withColumnRenamed("id", "account_id"), "accounts")
    assert sorted(r[0] for r in appended.collect()) == [10, 11, 12, 20, 21]
    assert store.location("accounts").endswith("v=000002")


def test_jdbc_round_trip_in_process_database(spark):
    """An in-memory Derby database lives inside the Spark JVM: no server or port."""
    import datetime as dt

    from outagelink.schemas import ACCOUNTS
    from outagelink.sources.sinks import write_jdbc
    from outagelink.sources.tables import read_jdbc_table

    url = "jdbc:derby:memory:outagelink_accounts;create=true"
    rows = [(1, "12 OAK ST", "12", "Alamo", "94507", "1000000001", "E", None, dt.datetime(2026, 9, 10))]
    accounts = spark.createDataFrame(rows, ACCOUNTS)
    opts = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}
    write_jdbc(accounts, url, "ACCOUNTS", mode="overwrite", **opts)
    write_jdbc(accounts, url, "ACCOUNTS", mode="overwrite", **opts)
    back = read_jdbc_table(spark, url, "ACCOUNTS", "account_cache", preferTimestampNTZ="true", **opts)
    assert back.collect() == accounts.collect()


def test_conform_splits_every_row(spark, scratch_dir):
    from outagelink.operators.conform import conform
    from outagelink.schemas import SEED_WIDTHS


    # Made-up rows: one too long, one with a wide state, one that fits.
    rows = [address(1, full="x" * 255), address(2), address(3, name="Oak" + " " * 60)]
    df = addresses_df(spark, rows)
    df = df.withColumn("state", F.when(F.col("address_id") == 2, F.lit("CAL")).otherwise(F.col("state")))
    valid, rejected = conform(df, SEED_WIDTHS)
    assert [r["address_id"] for r in valid.collect()] == [3]
    assert sorted((r["address_id"], tuple(r["problems"])) for r in rejected.collect()) == [
        (1, ("full_address",)), (2, ("state",))]


def test_seed_table_by_city_round_trip_and_pruning(spark, scratch_dir):
    import re

    from outagelink.operators.seeds import build_seeds, filter_cities
    from outagelink.schemas import SEED_COLUMNS
    from outagelink.sources.sinks import write_seeds


    # Made-up addresses: a numeric-looking city, a blank one, a NULL one and accented text.
    rows = [address(1, city="Alamo"), address(2, city="alamo "), address(3, city="123"), address(4, city=""),
            address(5, city=None), address(6, city="Cañon City"), address(7, city="Alamo")]
    seeds = build_seeds(addresses_df(spark, rows), RUN_TS)
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    plain = write_seeds(store, seeds)
    by_city = write_seeds(store, seeds, by_city=True)
    assert sorted(by_city.select(*SEED_COLUMNS).collect()) == sorted(plain.collect())
    assert by_city.schema["city_key"].dataType.simpleString() == "string"
    focus = spark.createDataFrame([("ALAMO",), ("123 ",), ("cañon city",)], "city string")
    for cities in (["Alamo", "123"], focus):
        got = sorted(r["address_id"] for r in filter_cities(by_city, cities).collect())
        want = sorted(r["address_id"] for r in filter_cities(plain, cities).collect())
        assert got == want
    assert sorted(r["address_id"] for r in filter_cities(by_city).collect()) == [1, 2, 3, 6, 7]
    plan = filter_cities(by_city, focus)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*city_key", plan)
