"""City lists, run totals and the scope of a refresh, with expected rows written by hand."""

from outagelink.operators.accounts import accounts_in_seed_cities
from outagelink.operators.summaries import BY_NAME, BY_SIZE, city_counts, order_cities, run_summary

from helpers import accounts_df, address, addresses_df

# Made-up accounts: Alamo in three spellings, a leading space, a blank and a missing city.
ACCOUNTS = [
    (1, "ALAMO", "p1", "On"), (2, "Alamo ", "p2", None), (3, "alamo", None, "On"), (4, "Danville", "p4", ""),
    (5, " Danville", "p5", ""), (6, "  ", "p6", ""), (7, None, "p7", ""), (8, "Clayton", "p1", "On"), (9, "Clayton", "p1", "On"),
]


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_accounts_are_counted_by_city_key(spark):
    assert sorted(rows(city_counts(accounts_df(spark, ACCOUNTS)))) == [(" DANVILLE", 1), ("ALAMO", 3), ("CLAYTON", 2), ("DANVILLE", 1)]


def test_cities_in_order_of_size_or_name(spark):
    counts = city_counts(accounts_df(spark, ACCOUNTS))
    names = lambda order: [r["city"] for r in sorted(order_cities(counts, order).collect(), key=lambda r: r["position"])]
    assert names(BY_SIZE) == ["ALAMO", "CLAYTON", " DANVILLE", "DANVILLE"]
    assert names(BY_NAME) == [" DANVILLE", "ALAMO", "CLAYTON", "DANVILLE"]


def test_totals_count_the_blank_city_but_no_missing_one(spark):
    assert rows(run_summary(accounts_df(spark, ACCOUNTS))) == [(9, 5)]
    assert rows(run_summary(accounts_df(spark, []))) == [(0, 0)]


def test_accounts_in_cities_of_the_address_list(spark):
    seeds = addresses_df(spark, [address(1, city="alamo  "), address(2, city="Alamo"), address(3, city=""), address(4, city=None), address(5, city=" Danville")])
    kept = accounts_in_seed_cities(accounts_df(spark, ACCOUNTS), seeds)
    assert sorted(r["account_id"] for r in kept.collect()) == [1, 2, 3, 5]
