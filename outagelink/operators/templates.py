"""Fixed wordings behind messages that name different dates, times and places.

Two messages are alike if they have equally many words and few of them differ.  Cut into
one more piece than there may be differences, alike messages have an equal piece at the
same place, so only messages that share one are compared, word by word.  Messages that
differ only in words with digits are put together before that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import checkpointed
from .components import connected_components
from .similar import piece_of
from .skew import same_key

WHITE_SPACE = r"[ \t\n\r\x0B\f]+"
PLACES_A_DIFFERENCE = 5  # one word in so many may differ
_NUMBER = "\n"  # stands for a word with digits; no word holds white space


def message_templates(messages: DataFrame) -> DataFrame:
    """(example, template, messages, premises) for groups of alike ``messages`` (distinct texts and their ``premises``).

    Groups hold chains of alike messages.  ``example`` is the first text by code point.
    ``template`` has '*' where the words differ or hold digits; texts without words share ''."""
    word = F.filter(F.split("message", WHITE_SPACE), lambda w: w != "")
    words = messages.where("message IS NOT NULL").withColumn("words", F.transform(word, lambda w: F.when(w.rlike("[0-9]"), _NUMBER).otherwise(w)))
    shapes = checkpointed(words.groupBy("words").agg(
        F.min("message").alias("example"), F.count("*").alias("messages"), F.sum("premises").alias("premises")
    ).withColumn("shape", F.array_join("words", " ")))

    most = F.floor(F.size("words") / PLACES_A_DIFFERENCE).cast("int")
    numbered = shapes.select("shape", "words", F.size("words").alias("n"), most.alias("most")).withColumn("i", F.explode(F.sequence(F.lit(0), F.col("most"))))
    start, size = piece_of(F.col("n"), F.col("i"), F.col("most") + 1)
    pieces = numbered.where("most > 0").select("shape", "words", "n", "i", F.array_join(F.slice("words", start + 1, size), " ").alias("piece"))
    a, b = (pieces.select(*[F.col(c).alias(f"{side}_{c}") for c in pieces.columns]) for side in "ab")
    sharing = a.join(b, same_key(*[(F.col(f"a_{c}"), F.col(f"b_{c}")) for c in ("n", "i", "piece")])).where("a_shape < b_shape")
    differing = F.size(F.filter(F.zip_with("a_words", "b_words", lambda x, y: x != y), lambda d: d))
    links = sharing.where(differing * PLACES_A_DIFFERENCE <= F.col("a_n")).select("a_shape", "b_shape")

    own = shapes.select("shape", F.col("shape").alias("other"))
    member = connected_components(own.union(links)).toDF("_shape", "component")
    grouped = checkpointed(shapes.join(member, same_key((F.col("shape"), F.col("_shape")))))
    totals = grouped.groupBy("component").agg(F.min("example").alias("example"), F.sum("messages").alias("messages"), F.sum("premises").alias("premises"))
    places = grouped.select("component", F.posexplode("words").alias("place", "word")).groupBy("component", "place").agg(
        F.min("word").alias("word"), F.max("word").alias("_last"))
    fixed = F.when((F.col("word") == F.col("_last")) & (F.col("word") != _NUMBER), F.col("word")).otherwise("*")
    in_order = F.transform(F.sort_array(F.collect_list(F.struct("place", fixed.alias("word")))), lambda p: p["word"])
    templates = places.groupBy(F.col("component").alias("_component")).agg(F.array_join(in_order, " ").alias("template"))
    joined = totals.join(templates, F.col("component") == F.col("_component"), "left")
    return joined.select("example", F.coalesce("template", F.lit("")).alias("template"), "messages", "premises")
