"""Row builders shared by the tests; every address, account and reply they build is made up."""

import datetime as dt
import decimal

from outagelink.schemas import ACCOUNTS, ADDRESSES, RESPONSES

RUN_TS = dt.datetime(2024, 2, 1, 0, 0, 0)


_DEFAULT = object()


def address(address_id, number="12", name="Oak", p="", d="", t="", x="", unit="", city="Alamo", zip_code="94507",
            full=_DEFAULT):
    full = f"{number} {name}" if full is _DEFAULT else full
    return (address_id, p, d, name, t, x, unit, city, "CA", zip_code, number, full,
            decimal.Decimal("37.50000000"), decimal.Decimal("-122.00000000"))


def addresses_df(spark, rows):
    return spark.createDataFrame(rows, ADDRESSES)


def responses_df(spark, rows):
    """rows: (lookup_key, attempt, body); fetched_at is derived from the attempt."""
    stamped = [(k, a, dt.datetime(2026, 9, 1) + dt.timedelta(hours=a or 0), b) for k, a, b in rows]
    return spark.createDataFrame(stamped, RESPONSES)


def accounts_df(spark, rows):
    """rows: (account_id, city, premise_id, status)."""
    full = [(i, f"{i} OAK ST", str(i), c, "94507", p, "E", s, dt.datetime(2026, 8, 1)) for i, c, p, s in rows]
    return spark.createDataFrame(full, ACCOUNTS)


def premise_body(*items):
    """A premise search reply listing (pId, city, zip) items."""
    parts = [
        f'{{"pId":"{pid}","address":"12 OAK ST","streetNumber":"12","city":"{city}","zip":"{zip_code}","serviceType":"E"}}'
        for pid, city, zip_code in items
    ]
    return '{"body":{"Items":[' + ",".join(parts) + ']},"count":' + str(len(items)) + "}"
