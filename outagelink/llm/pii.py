"""Personal data in texts, found with column expressions only.

A regular expression per kind proposes spans.  Validators confirm them: card
numbers must pass the Luhn sum, account numbers (IBAN) the remainder by 97,
addresses and telephone numbers their ranges.  Each span has a score that words
nearby raise, such as "call" before a telephone number.  Spans of strict shape
stay whatever their score; looser ones, such as telephone numbers without a
country code, need the support of such a word.

The patterns never go back over what they have read, so that a long run of
letters or digits takes time in proportion to its length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import unused_name

OPEN, CLOSE, OTHER = "\x01", "\x02", "\x03"
SPAN = "struct<kind:string,start:bigint,end:bigint,score:double,strict:boolean>"
KINDS = ("email", "ip", "card", "phone", "iban")
CONTEXT = 40
LEAST_SCORE = 0.6
CHUNK = 128
PIECE = 256

PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])",
    "local phone": r"(?<![0-9+().-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
# Words that make a kind likelier when they stand shortly before a span.
NEARBY = {
    "email": "e-?mail|write|contact|correo|courriel",
    "ip": "ip|server|host|address|login",
    "card": "card|visa|credit|debit|payment|carte|karte|tarjeta",
    "phone": "phone|tel|telefon|call|mobile|cell|fax|tél|teléfono|contact",
    "iban": "iban|account|bank|konto|compte|cuenta|transfer",
}
# A word that tells that a text can hold the kind at all, looked for before the pattern is tried.
HINTS = {"email": "@", "ip": ".", "phone": "+"}


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    places = F.transform(
        F.sequence(F.lit(1), F.length(digits)),
        lambda i: F.substring(digits, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1),
    )
    return F.aggregate(places, F.lit(0), lambda total, x: total + F.when(x > 9, x - 9).otherwise(x)) % 10 == 0


def mod_97(account: Column) -> Column:
    """Whether an IBAN without spaces has valid check digits."""
    turned = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))
    code = lambda i: F.ascii(F.substring(turned, i, F.lit(1)))
    rest = F.aggregate(
        F.sequence(F.lit(1), F.length(turned)),
        F.lit(0),
        lambda rest, i: F.when(code(i) < 65, (rest * 10 + code(i) - 48) % 97).otherwise((rest * 100 + code(i) - 55) % 97),
    )
    return rest == 1


VALID = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: m.rlike(r"^0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])){3}$"),
    "card": lambda m: F.when(F.length(_digits(m)).between(13, 19), luhn(_digits(m))).otherwise(False),
    "phone": lambda m: F.length(_digits(m)).between(9, 15),
    "iban": lambda m: mod_97(F.replace(m, F.lit(" "), F.lit(""))),
    "local phone": lambda m: F.lit(True),
}


def _collect(items: Column, start: Column, step: Callable, kind: str) -> Column:
    """What ``step`` finds in ``items``, going from first to last, as an array.

    ``step`` takes the state and an item and returns the next state, a value and whether to keep it.
    Values gather in short arrays first, since an array is copied whenever it grows."""
    none, nothing = F.array().cast(f"array<{kind}>"), F.array().cast(f"array<array<{kind}>>")

    def one(seen: Column, item: Column) -> Column:
        state, value, keep = step(seen["state"], item)
        return F.struct(state.alias("state"), F.when(keep, F.array_append(seen["found"], value)).otherwise(seen["found"]).alias("found"))

    def in_all(every: Column) -> Column:
        def some(seen: Column, first: Column) -> Column:
            return F.aggregate(
                F.slice(every, first, CHUNK), F.struct(seen["state"].alias("state"), none.alias("found")), one,
                lambda part: F.struct(part["state"].alias("state"), F.array_append(seen["found"], part["found"]).alias("found")),
            )

        firsts = F.sequence(F.lit(1), F.greatest(F.size(every), F.lit(1)), F.lit(CHUNK))
        return F.flatten(F.aggregate(firsts, F.struct(start.alias("state"), nothing.alias("found")), some, lambda seen: seen["found"]))

    return _once(items, in_all)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often ``use`` needs it."""
    return F.transform(F.array(value), use)[0]


def _spans(text: Column, kind: str) -> Column:
    """The confirmed spans of one kind, in order, with starts and ends in code points."""
    name = kind.removeprefix("local ")
    strict = kind in PATTERNS and kind not in ("iban", "local phone")
    marked = F.regexp_replace(text, PATTERNS[kind], f"{OPEN}$0{CLOSE}")

    def step(seen: Column, part: Column) -> tuple[Column, Column, Column]:
        holds = part.contains(CLOSE)
        match = F.substring_index(part, CLOSE, 1)
        near = seen["before"].rlike(rf"(?i)\b(?:{NEARBY[name]})\b")
        score = F.lit(0.5 if kind != "iban" else 0.7) + F.when(near, 0.3).otherwise(0.0)
        span = F.struct(
            F.lit(name).alias("kind"), seen["at"].alias("start"), (seen["at"] + F.length(match)).alias("end"),
            score.alias("score"), F.lit(strict).alias("strict"),
        )
        end = F.translate(F.right(part, F.lit(CONTEXT + 1)), CLOSE, "")
        after = F.struct(
            (seen["at"] + F.length(part) - holds.cast("int")).alias("at"),
            F.right(F.concat(seen["before"], end), F.lit(CONTEXT)).alias("before"),
        )
        return after, span, holds & VALID[kind](match) & (F.lit(strict) | (score >= LEAST_SCORE))

    found = _collect(F.split(marked, OPEN), F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("before")), step, SPAN)
    hint = text.contains(HINTS[kind]) if kind in HINTS else F.lit(True)
    return F.when(hint & text.rlike(PATTERNS[kind]), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_personal_data(docs: DataFrame, text_col: str = "text", to: str = "spans") -> DataFrame:
    """``docs`` with an array of spans (kind, start, end, score, strict), by kind and then by start.

    Starts and ends are in code points, ends exclusive.  Null and empty texts have no spans;
    repeated rows have the same ones."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    marks = text.contains(OPEN) | text.contains(CLOSE)
    clean = F.when(marks, F.translate(text, OPEN + CLOSE, OTHER + OTHER)).otherwise(text)
    base = {k: _spans(clean, k) for k in KINDS}
    apart = lambda phones: F.filter(
        _spans(clean, "local phone"), lambda new: ~F.exists(phones, lambda old: (old["start"] < new["end"]) & (new["start"] < old["end"]))
    )
    names = {k: unused_name(docs, f"{to}_{k}") for k in KINDS}
    out = docs.withColumns({names[k]: base[k] for k in KINDS})
    both = F.array_sort(F.concat(F.col(names["phone"]), apart(F.col(names["phone"]))))
    ordered = [both if k == "phone" else F.col(names[k]) for k in KINDS]
    return out.withColumn(to, F.concat(*ordered)).drop(*names.values())


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind, such as ``<email>``.

    Of spans that overlap, the one that begins first counts.  All other columns stay, null and
    empty texts too, and repeated rows are treated alike."""
    spans, text = unused_name(docs, "personal_data"), F.col(text_col)
    length = F.length(text).cast("long")
    end = F.struct(length.alias("start"), length.alias("end"), F.lit("").alias("name"))
    named = F.transform(F.col(spans), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.concat(F.lit("<"), s["kind"], F.lit(">")).alias("name")))

    def replaced(pieces: Column) -> Column:
        def step(at: Column, span: Column) -> tuple[Column, Column, Column]:
            first = F.floor(at / PIECE).cast("int")
            around = F.array_join(F.slice(pieces, first + 1, F.greatest(F.floor(span["start"] / PIECE).cast("int") - first, F.lit(0)) + 1), "")
            before = F.substring(around, (at % PIECE + 1).cast("int"), (span["start"] - at).cast("int"))
            return F.greatest(at, span["end"]), F.concat(before, span["name"]), span["start"] >= at

        return F.array_join(_collect(F.concat(F.array_sort(named), F.array(end)), F.lit(0).cast("long"), step, "string"), "")

    # A place in a text is found by counting from its beginning, so the text is cut into short pieces first.
    clean = _once(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{PIECE}}}"), F.lit(0)), replaced)
    return find_personal_data(docs, text_col, spans).withColumn(text_col, F.when(F.size(spans) > 0, clean).otherwise(text)).drop(spans)


def as_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kinds(spans: Column, kinds: tuple[str, ...] = KINDS) -> dict[str, Column]:
    """Number of strict spans of each kind, as columns n_<kind>."""
    n = lambda kind: F.size(F.filter(spans, lambda s: s["strict"] & (s["kind"] == kind))).cast("long")
    return {f"n_{k}": n(k) for k in kinds}
