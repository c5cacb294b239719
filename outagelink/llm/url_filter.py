"""Judging web addresses by rules and, where no rule fits, by the words in them.

Host names join words without a space.  A unigram model, counted over the titles
of all pages, splits them into their likeliest words.  Multinomial naive Bayes
then weighs the words of host and path.  It learns from the addresses
themselves: those with a word of an unwanted subject in their host are its first
examples, and from them it learns which other words go with these subjects.
The weights of frequent words are sent to all tasks, those of rare ones joined.
"""

from __future__ import annotations

import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.skew import same_key
from .storage import checkpointed, map_batches

ALLOW, BLOCK = "allow", "block"
MOST_WORDS = 50_000
LONGEST_WORD = 63  # the most letters that a part of a host name can have
# Words of gambling, pornography, sham medicine, lending, spam and tracking.
UNWANTED = ("adult ads bet bets betting casino cheap click crack escort gambling jackpot keygen loan loans lottery malware phishing pills poker "
            "porn sex slots spam spyware torrent track tracker viagra warez xxx").split()
# Common words and names that hold one of them by chance.
HARMLESS = """abetting adulthood alphabet alphabetical alphabets backtrack ballads beads beta beth bethany bethlehem betray better between bradshaw
    broadside cheapside cracker crackers crossroads dads diabetes downloads elizabeth essex firecracker gladstone grads heads headset headstone homesteads
    lads lambeth leads loads macbeth middlesex nomads nutcracker pads pillsbury quads racetrack railroads reads roads salads sextant sextet sexton sherbet
    sloan sloane soundtrack spills spreads squads sussex threads tibet tibetan timeslots toads torrential tracksuit treads unisex uploads wessex""".split()

_LETTERS = re.compile(r"[^\W\d_]+")


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z lower-cased, and path; both empty for null and without ``://``."""
    part = lambda n: F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", n), F.lit(""))
    return F.translate(part(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), part(2)


def longest_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules`` (host and beginning of the path, such as ``example.com/en/``) that fits, else null.

    A rule fits its host and all subdomains."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


class Segmenter:
    """Splits joined words into the likeliest sequence, given how often each word occurs."""

    def __init__(self, counts: dict[str, int]):
        total = sum(counts.values()) + 1
        self.cost = {w: math.log(total / n) for w, n in counts.items()}
        self.unknown = math.log(total)
        self._known: dict[str, list[str]] = {}

    def split(self, name: str) -> list[str]:
        if name not in self._known:
            if len(self._known) > 200_000:
                self._known.clear()
            self._known[name] = self._search(name)
        return self._known[name]

    def _search(self, name: str) -> list[str]:
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            # An unknown word costs more with each letter, so it is never cheaper than known ones.
            best.append(min((best[start][0] + self.cost.get(name[start:end], self.unknown + 2.3 * (end - start)), start)
                            for start in range(max(0, end - LONGEST_WORD), end)))
        out, end = [], len(name)
        while end:
            out.append(name[best[end][1] : end])
            end = best[end][1]
        return out[::-1]

    def words(self, host: str, path: str) -> list[str]:
        """Words of both, those of the path marked with a slash."""
        in_host = [w for part in _LETTERS.findall(host) for w in self.split(part)]
        return in_host + ["/" + w for part in _LETTERS.findall(path.lower()) for w in self.split(part)]


def with_subjects(counts: dict[str, int]) -> dict[str, int]:
    """``counts`` with all UNWANTED and HARMLESS words.

    Those that never occurred count as seen once.  A harmless word counts at least as often as an
    unwanted one in it, so that it is never split there."""
    known = counts | {w: max(counts.get(w, 0), 1) for w in UNWANTED}
    return known | {w: max([known.get(w, 0)] + [known[u] for u in UNWANTED if u in w]) for w in HARMLESS}


def count_words(titles: DataFrame, column: str) -> dict[str, int]:
    """The MOST_WORDS most frequent words of a text column."""
    words = titles.select(F.explode(F.split(F.lower(column), r"[^\p{L}]+")).alias("word")).where("word != ''")
    top = words.groupBy("word").count().orderBy(F.desc("count"), "word").limit(MOST_WORDS)
    return {r["word"]: r["count"] for r in top.collect()}


def naive_bayes(urls: DataFrame, segmenter: Segmenter) -> tuple[float, dict[str, float], DataFrame | None]:
    """Log odds of an unwanted address in general and for each of the MOST_WORDS most frequent words,
    and (host, path, rare) with the sum for all other words, or None if there are none."""

    def task(batches):
        for batch in batches:
            word, bad = [], []
            for host, path in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = segmenter.words(host, path)
                unwanted = not set(UNWANTED).isdisjoint(words)
                word += ["", *words]
                bad += [unwanted] * (len(words) + 1)
            yield pa.RecordBatch.from_arrays([pa.array(word, pa.string()), pa.array(bad, pa.bool_())], ["word", "bad"])

    seen = checkpointed(map_batches(urls.select("host", "path"), task, "word string, bad boolean").groupBy("word").agg(
        F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")))
    rows = {r["word"]: (r["bad"], r["good"]) for r in seen.orderBy(F.desc(F.col("bad") + F.col("good")), "word").limit(MOST_WORDS).collect()}
    bad, good = rows.pop("", (0, 0))
    all_bad, all_good, words = seen.where("word != ''").agg(F.sum("bad"), F.sum("good"), F.count("*")).first()
    in_bad, in_good = (all_bad or 0) + words + 1, (all_good or 0) + words + 1
    odds = {w: math.log((b + 1) / in_bad) - math.log((g + 1) / in_good) for w, (b, g) in rows.items()}
    general = math.log((bad + 1) / (good + 1))
    if words == len(odds):
        return general, odds, None

    def others(batches):
        for batch in batches:
            found = [(h, p, w) for h, p in zip(*(c.to_pylist() for c in batch.columns)) for w in segmenter.words(h, p) if w not in odds]
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.string()) for i in range(3)], ["host", "path", "word"])

    weight = F.log((F.col("bad") + 1) / in_bad) - F.log((F.col("good") + 1) / in_good)
    rare = map_batches(urls.select("host", "path").distinct(), others, "host string, path string, word string")
    weights = seen.select(F.col("word").alias("_word"), weight.alias("weight"))
    return general, odds, rare.join(weights, same_key((F.col("word"), F.col("_word")))).groupBy("host", "path").agg(F.sum("weight").alias("rare"))


def judge_urls(pages: DataFrame, rules: dict[str, str], id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(id, host, path, rule, verdict, log_odds) for each row; ``rules`` maps a rule to ``allow`` or ``block``.

    ``log_odds`` above 0 speak for blocking and decide where no rule fits.  Addresses without
    a host have the odds of addresses in general."""
    host, path = split_url(F.col(url_col).cast("string"))
    urls = pages.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path")).withColumn("rule", longest_rule(F.col("host"), F.col("path"), rules))
    titles = pages.select(F.regexp_extract(F.col(html_col).cast("string"), "(?is)<title[^>]*>([^<]*)", 1).alias("title"))
    segmenter = Segmenter(with_subjects(count_words(titles, "title")))
    general, odds, rare = naive_bayes(urls, segmenter)
    if rare is None:
        urls = urls.withColumn("rare", F.lit(0.0))
    else:
        rare = rare.toDF("_host", "_path", "rare")
        same = same_key((F.col("host"), F.col("_host")), (F.col("path"), F.col("_path")))
        urls = urls.join(rare, same, "left").select("id", "host", "path", "rule", F.coalesce("rare", F.lit(0.0)).alias("rare"))

    def task(batches):
        for batch in batches:
            parts = zip(*(batch.column(i).to_pylist() for i in (1, 2, 4)))
            found = [general + sum(odds.get(w, 0.0) for w in segmenter.words(host, path)) + rest for host, path, rest in parts]
            verdict = [rules[r] if r else BLOCK if x > 0 else ALLOW for r, x in zip(batch.column(3).to_pylist(), found)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(verdict, pa.string()), pa.array(found, pa.float64())],
                                             ["id", "host", "path", "rule", "verdict", "log_odds"])

    kind = urls.schema["id"].dataType.simpleString()
    return map_batches(urls, task, f"id {kind}, host string, path string, rule string, verdict string, log_odds double").withColumnRenamed("id", id_col)
