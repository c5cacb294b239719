import datetime as dt

from pyspark.sql import functions as F

from outagelink.operators.seeds import build_seeds, with_prior_status
from outagelink.plans.discovery import discover_accounts
from outagelink.plans.scan import scan_seed_status

from helpers import RUN_TS, address, addresses_df, premise_body, responses_df

# Made-up address master: two seeds share one street address, one city is padded.
ADDRESSES = [
    address(10, number="12", name="Oak", t="St", city="Alamo", zip_code="94507"),
    address(11, number="12", name="Oak", t="St", city="ALAMO", zip_code="94507", unit="2", full="12 Oak St #2"),
    address(12, number="5", name="Elm", city="Alamo ", zip_code="94507"),
    address(13, number="7", name="Pine", city="Danville", zip_code="94526"),
    address(14, number="9", name="Fir", city=None),
    address(15, number="3", name="Ash", city="Alamo", zip_code="94507"),
]
PREMISES = [
    ("12 Oak St", 1, premise_body(("p1", "ALAMO", "94507"), ("p2", "Alamo", "94507-1234"), ("p3", "Danville", "94526"))),
    ("5 Elm", 1, premise_body(("p4", "ALAMO", "94507"))),
    ("7 Pine", 1, "<html>busy</html>"),
    ("7 Pine", 2, premise_body(("p5", "Danville", "94526"))),
    ("3 Ash", 1, '{"body":{"Items":[]}}'),
]
STATUSES = [
    ("p1", 1, '{"Items":[{"message":"Power off"}]}'),
    ("p2", 1, '{"Items":[]}'),
    ("p5", 1, '{"Items":[{"note":"x"},{"message":"On"}]}'),
]


def _tables(spark):
    return (addresses_df(spark, ADDRESSES), responses_df(spark, PREMISES), responses_df(spark, STATUSES))


def test_discovery_rows(spark):
    a, p, s = _tables(spark)
    seeds = build_seeds(a, RUN_TS)
    out = discover_accounts(seeds, p, s, RUN_TS).orderBy("account_id").collect()
    got = [(r["account_id"], r["premise_id"], r["city"], r["zip_code"], r["status"]) for r in out]
    # Seeds in display order: 12 Oak St (10), 12 Oak St #2 (11), 3 Ash, 5 Elm, 7 Pine, 9 Fir.
    assert got == [
        (1, "p1", "ALAMO", "94507", "Power off"),
        (2, "p2", "Alamo", "94507-1234", "No Update Available"),
        (3, "p1", "ALAMO", "94507", "Power off"),
        (4, "p2", "Alamo", "94507-1234", "No Update Available"),
        (5, "p5", "Danville", "94526", "Status Retrieval Error"),
    ]
    assert all(r["changed_at"] == RUN_TS and r["address"] == "12 OAK ST" for r in out)


def test_discovery_focus(spark):
    a, p, s = _tables(spark)
    seeds = build_seeds(a, RUN_TS)
    out = discover_accounts(seeds, p, s, RUN_TS, cities=["danville "]).collect()
    assert [(r["account_id"], r["premise_id"]) for r in out] == [(1, "p5")]


def test_seed_scan_writes_first_city_and_zip_match(spark):
    a, p, s = _tables(spark)
    seeds = build_seeds(a, RUN_TS)
    out = {r["address_id"]: (r["status"], r["changed_at"]) for r in scan_seed_status(seeds, p, s, RUN_TS).collect()}
    assert out[10] == ("Power off", RUN_TS)
    assert out[11] == ("Power off", RUN_TS)
    assert out[12] == ("", RUN_TS)  # padded city matches no premise city
    assert out[13] == ("Status Retrieval Error", RUN_TS)
    assert out[14] == ("", RUN_TS)
    assert out[15] == ("", RUN_TS)


def test_partial_scan_then_resume_equals_full_scan(spark):
    a, p, s = _tables(spark)
    seeds = build_seeds(a, RUN_TS)
    full = {r["seed_id"]: r["status"] for r in scan_seed_status(seeds, p, s, RUN_TS).collect()}
    first = scan_seed_status(seeds, p, s, RUN_TS, cities=["Alamo"])
    later = RUN_TS + dt.timedelta(hours=1)
    resumed = scan_seed_status(first, p, s, later, cities=None, resume=True)
    got = {r["seed_id"]: r["status"] for r in resumed.collect()}
    assert got == full


def test_resume_keeps_prior_and_retries_errors_on_request(spark):
    a, p, s = _tables(spark)
    seeds = build_seeds(a, RUN_TS)
    progress = spark.createDataFrame(
        [(10, "Status Retrieval Error", dt.datetime(2026, 9, 1)), (13, "Earlier", dt.datetime(2026, 9, 2)),
         (15, None, None)],
        "address_id long, status string, changed_at timestamp_ntz",
    )
    prior = with_prior_status(seeds, progress, F.lit(None).cast("timestamp_ntz"))
    kept = {r["address_id"]: (r["status"], r["changed_at"]) for r in scan_seed_status(prior, p, s, RUN_TS, resume=True).collect()}
    assert kept[10] == ("Status Retrieval Error", dt.datetime(2026, 9, 1))
    assert kept[11] == ("Power off", RUN_TS)
    assert kept[13] == ("Earlier", dt.datetime(2026, 9, 2))
    assert kept[15] == (None, None)
    assert kept[12] == ("", None)
    retried = {r["address_id"]: r["status"] for r in scan_seed_status(prior, p, s, RUN_TS, resume=True, retry_errors=True).collect()}
    assert retried[10] == "Power off"
