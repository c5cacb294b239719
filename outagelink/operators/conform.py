"""Width checks against a table's declared text widths.

A value fits when its length in characters, trailing spaces ignored, is at
most the column's width; NULL fits.  Nothing is truncated: rows that do not fit
are set aside with the names of the offending columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def width_problems(widths: dict[str, int]) -> Column:
    """array<string> of the columns (in the given order) whose value is too wide."""
    flags = [
        F.when(F.length(F.rtrim(F.col(c))) > w, F.lit(c)) for c, w in widths.items()
    ]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def conform(df: DataFrame, widths: dict[str, int]) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into (valid rows, rejected rows with a ``problems`` column)."""
    checked = df.withColumn("problems", width_problems(widths))
    valid = checked.where(F.size("problems") == 0).drop("problems")
    rejected = checked.where(F.size("problems") > 0)
    return valid, rejected
