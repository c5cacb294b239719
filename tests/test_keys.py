import itertools


from outagelink.functions.keys import city_key, null_aware_lookup_key, strict_lookup_key

from helpers import address, addresses_df

# Number 12, name Oak; (prefix type, prefix direction, street type, suffix direction) -> (strict, null-aware)
CASES = [
    (("", "", "", ""), "12 Oak", "12 Oak"),
    (("", "", "St", ""), "12 Oak St", "12 Oak St"),
    (("", "", "", "W"), "12 Oak W", "12 Oak W"),
    (("", "", "St", "W"), "12 Oak St W", "12 Oak St W"),
    (("Via", "", "", ""), "12 Oak Via", "12 Oak Via"),
    (("", "N", "", ""), "12 N Oak", "12 N Oak"),
    (("", "N", "St", ""), "12 N Oak St", "12 N Oak St"),
    (("", "N", "St", "W"), None, None),
    ((None, None, "St", None), None, "12 Oak St"),
    ((None, None, "", None), None, "12 Oak "),
    ((None, "", "St", None), None, "12  Oak St"),
    (("", None, "St", ""), None, None),
    (("", "", " ", ""), "12 Oak", "12 Oak"),
    (("", "", "St ", ""), "12 Oak St ", "12 Oak St "),
]


def _keys(spark, rows):
    df = addresses_df(spark, rows)
    out = df.select("address_id", strict_lookup_key().alias("s"), null_aware_lookup_key().alias("n"))
    return {r["address_id"]: (r["s"], r["n"]) for r in out.collect()}


def test_key_shapes(spark):
    rows = [address(i, p=p, d=d, t=t, x=x) for i, ((p, d, t, x), _, _) in enumerate(CASES)]
    got = _keys(spark, rows)
    for i, (_, strict, null_aware) in enumerate(CASES):
        assert got[i] == (strict, null_aware), CASES[i]


def test_null_number_or_name_gives_null(spark):
    got = _keys(spark, [address(1, number=None), address(2, name=None), address(3, number=None, t=None)])
    assert got == {1: (None, None), 2: (None, None), 3: (None, None)}


def test_all_81_part_states(spark):
    # Each optional part is '', NULL or a value: strict composes 7 states, null-aware 24.
    states = list(itertools.product(["", None, "v"], repeat=4))
    rows = [address(i, p=a, d=b, t=c, x=d) for i, (a, b, c, d) in enumerate(states)]
    got = _keys(spark, rows)
    strict = sum(1 for s, _ in got.values() if s is not None)
    null_aware = sum(1 for _, n in got.values() if n is not None)
    assert (strict, null_aware) == (7, 24)
    assert all(n == s for s, n in got.values() if s is not None)


def test_city_key_ignores_case_and_trailing_spaces_only(spark):
    df = spark.createDataFrame([("Alamo ",), (" alamo",), ("ALAMO",), (None,), ("",)], "city string")
    got = [r[0] for r in df.select(city_key("city")).collect()]
    assert got == ["ALAMO", " ALAMO", "ALAMO", None, ""]
