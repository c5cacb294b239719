"""The most similar text within a few edits, for tables of any size.

An edit inserts, deletes or replaces a character.  If a text is cut into one more
piece than there may be edits, at least one piece comes through unchanged and has
moved by no more than the other edits allow.  So known texts are indexed by their
pieces, and a text only meets those that share a piece with it at a fitting place;
the edits are then counted exactly.  Nothing is missed, and texts are never compared
all with all.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .skew import same_key


def piece_of(length: Column, number: Column, pieces: int) -> tuple[Column, Column]:
    """Start (from 0) and size of piece ``number`` of a text; the last pieces take what doesn't divide evenly."""
    size = F.floor(length / pieces).cast("int")
    short = pieces - length % pieces  # pieces of the smaller size, which come first
    return number * size + F.greatest(number - short, F.lit(0)), size + (number >= short).cast("int")


def _entries(known: DataFrame, text: str, max_edits: int) -> DataFrame:
    """``known`` with one row for each piece (``_n``, ``_i``, ``_piece``) under which its text is found."""
    rows = known.withColumn("_i", F.explode(F.array(*map(F.lit, range(max_edits + 1))))).withColumn("_n", F.char_length(text))
    start, size = piece_of(F.col("_n"), F.col("_i"), max_edits + 1)
    return rows.withColumn("_piece", F.substring(text, start + 1, size))


def _probes(texts: DataFrame, text: str, max_edits: int) -> DataFrame:
    """``texts`` with one row for each piece that a known text within ``max_edits`` could share with it."""
    places = [
        (longer, i, moved)
        for longer in range(-max_edits, max_edits + 1)  # by how much the text is longer than the known one
        for i in range(max_edits + 1)  # before piece i there are at most i edits, and after it at most the others
        for moved in range(max(-i, longer - (max_edits - i)), min(i, longer + max_edits - i) + 1)
    ]
    place = F.explode(F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in zip(("longer", "i", "moved"), p)]) for p in places]))
    rows = texts.withColumn("_shift", place).withColumn("_probe_n", F.char_length(text) - F.col("_shift.longer")).where("_probe_n >= 0")
    start, size = piece_of(F.col("_probe_n"), F.col("_shift.i"), max_edits + 1)
    rows = rows.withColumn("_from", start + F.col("_shift.moved")).withColumn("_size", size)
    fitting = rows.where((F.col("_from") >= 0) & (F.col("_from") + F.col("_size") <= F.char_length(text)))
    return fitting.select(*texts.columns, "_probe_n", F.col("_shift.i").alias("_probe_i"), F.substring(text, F.col("_from") + 1, F.col("_size")).alias("_probe"))


def most_similar(
    texts: DataFrame, known: DataFrame, text: str, known_text: str, max_edits: int, within: Sequence[str] = (), ties: Sequence[str] = ()
) -> DataFrame:
    """For each distinct row of ``texts``, the row of ``known`` whose ``known_text`` takes the fewest edits.

    Returns the columns of ``texts``, then ``best``: a struct of ``edits``, the columns ``ties``
    and ``known_text``.  Between equally similar rows the smallest struct decides, texts by code point.
    Only rows equal in the columns ``within``, which both tables have, are compared.  Texts
    with nothing within ``max_edits`` (1 or more) and null texts are left out.  Columns of
    ``known`` besides ``within`` must not be named like those of ``texts``."""
    left = texts.where(F.col(text).isNotNull()).distinct()
    right = known.where(F.col(known_text).isNotNull()).select(*[F.col(c).alias(f"_{c}") for c in within], *{known_text: 0, **dict.fromkeys(ties)}).distinct()
    probes, entries = _probes(left, text, max_edits), _entries(right, known_text, max_edits)
    pairs = [(F.col(c), F.col(f"_{c}")) for c in within] + [(F.col(p), F.col(e)) for p, e in (("_probe_n", "_n"), ("_probe_i", "_i"), ("_probe", "_piece"))]
    edits = F.levenshtein(F.col(text), F.col(known_text), max_edits)
    near = probes.join(entries, same_key(*pairs)).withColumn("_edits", edits).where(F.col("_edits") >= 0)
    best = F.min(F.struct(F.col("_edits").alias("edits"), *ties, *([] if known_text in ties else [known_text])))
    return near.groupBy(*left.columns).agg(best.alias("best"))
