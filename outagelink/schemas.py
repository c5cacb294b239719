"""Declared schemas, column widths and the fixed texts written as statuses."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Texts written when a status reply is empty or unusable.
EMPTY_TEXT = "No Update Available"
ERROR_TEXT = "Status Retrieval Error"

# The as-of time used when a job is not given one.  Jobs over captured replies
# are replays, so the clock is a parameter; this default is the close of the
# captured incident window.  Override per session with ``outagelink.run_ts``.
DEFAULT_RUN_TS = dt.datetime(2026, 9, 10, 0, 0, 0)


def ntz(ts: dt.datetime) -> Column:
    """A TIMESTAMP_NTZ literal of the wall-clock time ``ts``, whatever the session zone."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")


# The four optional street parts, in the order they appear in the table.
STREET_PARTS = ("prefix_type", "prefix_direction", "street_type", "suffix_direction")

ADDRESS_TEXT_COLUMNS = (
    "prefix_type",
    "prefix_direction",
    "street_name",
    "street_type",
    "suffix_direction",
    "unit_number",
    "city",
    "state",
    "zip_code",
    "street_number",
    "full_address",
)

COORD = T.DecimalType(38, 8)

ADDRESSES = T.StructType(
    [T.StructField("address_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ADDRESS_TEXT_COLUMNS]
    + [T.StructField("latitude", COORD), T.StructField("longitude", COORD)]
)

ADDRESS_COLUMNS = tuple(ADDRESSES.fieldNames())

SEED_COLUMNS = (
    ("seed_id",) + ADDRESS_COLUMNS + ("lookup_key", "status", "changed_at")
)

RESPONSES = T.StructType(
    [
        T.StructField("lookup_key", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("fetched_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

ACCOUNTS = T.StructType(
    [
        T.StructField("account_id", T.LongType()),
        T.StructField("address", T.StringType()),
        T.StructField("street_number", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zip_code", T.StringType()),
        T.StructField("premise_id", T.StringType()),
        T.StructField("service_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
)

ACCOUNT_COLUMNS = tuple(ACCOUNTS.fieldNames())

SCAN_PROGRESS = T.StructType(
    [
        T.StructField("address_id", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
    ]
)

FOCUS_CITIES = T.StructType([T.StructField("city", T.StringType())])

TABLE_SCHEMAS = {
    "addresses": ADDRESSES,
    "premise_responses": RESPONSES,
    "status_responses": RESPONSES,
    "account_cache": ACCOUNTS,
    "scan_progress": SCAN_PROGRESS,
    "focus_cities": FOCUS_CITIES,
}

# Text widths of the seed table's columns (characters, trailing spaces ignored).
SEED_WIDTHS = {
    "prefix_type": 4,
    "prefix_direction": 4,
    "street_name": 50,
    "street_type": 6,
    "suffix_direction": 4,
    "unit_number": 10,
    "city": 50,
    "state": 2,
    "zip_code": 20,
    "street_number": 10,
    "full_address": 254,
}

# Text widths of the account table's columns.
ACCOUNT_WIDTHS = {
    "address": 254,
    "street_number": 20,
    "city": 50,
    "zip_code": 20,
    "premise_id": 20,
    "service_type": 10,
    "status": 1000,
}
