"""Lookup keys and city keys, as native Column expressions.

The premise search takes a street address composed from the address parts.
Of the sixteen combinations of the four optional parts (prefix type P, prefix
direction D, street type T, suffix direction X) seven have a key shape; the
others cannot be searched and give NULL.  Shapes, with N the street number and
S the street name:

    none 'N S'   T 'N S T'   X 'N S X'   T,X 'N S T X'
    P 'N S P'    D 'N D S'   D,T 'N D S T'

The prefix type goes after the name.  Values are used as stored, joined by
single spaces; a NULL number or name gives NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bit weight of each optional part in the presence mask.
_WEIGHTS = {"prefix_type": 8, "prefix_direction": 4, "street_type": 2, "suffix_direction": 1}

STRICT = "strict"
NULL_AWARE = "null_aware"
KEY_MODES = (STRICT, NULL_AWARE)


def city_key(city: Column | str) -> Column:
    """City as compared when grouping and scoping: upper case, trailing spaces removed."""
    c = F.col(city) if isinstance(city, str) else city
    return F.upper(F.rtrim(c))


def _mask(present: dict[str, Column]) -> Column:
    return reduce(
        lambda a, b: a + b,
        [F.when(present[p], F.lit(w)).otherwise(F.lit(0)) for p, w in _WEIGHTS.items()],
    )


def _by_shape(mask: Column) -> Column:
    n, s = F.col("street_number"), F.col("street_name")
    p, d = F.col("prefix_type"), F.col("prefix_direction")
    t, x = F.col("street_type"), F.col("suffix_direction")
    sp = F.lit(" ")
    return (
        F.when(mask == 0, F.concat(n, sp, s))
        .when(mask == 2, F.concat(n, sp, s, sp, t))
        .when(mask == 1, F.concat(n, sp, s, sp, x))
        .when(mask == 3, F.concat(n, sp, s, sp, t, sp, x))
        .when(mask == 8, F.concat(n, sp, s, sp, p))
        .when(mask == 4, F.concat(n, sp, d, sp, s))
        .when(mask == 6, F.concat(n, sp, d, sp, s, sp, t))
    )


def _any_part_null() -> Column:
    return reduce(lambda a, b: a | b, [F.col(p).isNull() for p in _WEIGHTS])


def strict_lookup_key() -> Column:
    """Key over the address columns where a blank part is absent and a NULL part
    makes the row unsearchable.  A part of only spaces counts as blank."""
    present = {p: F.rtrim(F.col(p)) != "" for p in _WEIGHTS}
    return F.when(~_any_part_null(), _by_shape(_mask(present)))


def null_aware_lookup_key() -> Column:
    """Key that also searches rows with NULL parts.

    A row without NULL parts gets the strict key.  In a row with any NULL part a
    part is present when it is not NULL, so '' or ' ' counts as present and
    leaves the extra spaces in the key."""
    present = {p: F.col(p).isNotNull() for p in _WEIGHTS}
    return F.coalesce(strict_lookup_key(), F.when(_any_part_null(), _by_shape(_mask(present))))


def lookup_key(mode: str = STRICT) -> Column:
    """The strict or null-aware lookup key over the address columns."""
    if mode == STRICT:
        return strict_lookup_key()
    if mode == NULL_AWARE:
        return null_aware_lookup_key()
    raise ValueError(f"unknown key mode {mode!r}; expected one of {KEY_MODES}")


def part_state(col: str) -> Column:
    """'null', 'blank' (empty after removing trailing spaces) or 'value'."""
    c = F.col(col)
    return F.when(c.isNull(), "null").when(F.rtrim(c) == "", "blank").otherwise("value")
