"""Reading the service replies, as native Column expressions.

Replies are parsed with ``try_parse_json`` into a VARIANT, which tells a body
that is not JSON (NULL) from JSON that lacks a field, and lets each item be
read on its own so that one malformed item does not hide the others.

Premise search reply: ``{"body": {"Items": [{pId, address, streetNumber, city,
zip, serviceType}, ...]}}``; usable when ``body.Items`` is an array.

Status reply: ``{"Items": [{"message": text}, ...]}``; usable when it is JSON.
Its outcome is one of

* ``ok``    -- Items is a non-empty array and every item has a message;
               the last message, cleaned, is the status,
* ``empty`` -- Items is ``[]``,
* ``error`` -- anything else: no Items, Items not an array, an item without a
               message, a body that is not JSON or no reply at all.

``stops`` is true when the first item has a message: a seed scan stops at the
first such reply, whatever the later items hold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import EMPTY_TEXT, ERROR_TEXT
from .text import clean_message

# Fields of a premise item and the column each becomes.
PREMISE_FIELDS = (
    ("pId", "premise_id"),
    ("address", "address"),
    ("streetNumber", "street_number"),
    ("city", "city"),
    ("zip", "zip_code"),
    ("serviceType", "service_type"),
)


_END = "reply-end"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parsed(body: Column | str) -> Column:
    """The body as a VARIANT, NULL when it is NULL or not JSON as a whole.

    The parser stops after the first value and would take ``503 Service
    Unavailable`` for a number.  So the body is read as the first element of an
    array whose second and last element is a marker."""
    array = F.try_parse_json(F.concat(F.lit("["), _col(body), F.lit(f',"{_END}"]')))
    marked = lambda a: (F.try_variant_get(a, "$[1]", "string") == _END) & F.try_variant_get(a, "$[2]", "variant").isNull()
    whole = F.get(F.filter(F.array(array), marked), F.lit(0))  # parsed once, looked at twice
    return F.try_variant_get(whole, "$[0]", "variant")


def is_json(body: Column | str) -> Column:
    """True when the body parses as JSON."""
    return parsed(body).isNotNull()


def premise_items(body: Column | str) -> Column:
    """``body.Items`` as array<variant>; NULL unless it is a JSON array."""
    return premise_items_of(parsed(body))


def status_items(body: Column | str) -> Column:
    """``Items`` as array<variant>; NULL unless it is a JSON array."""
    return status_items_of(parsed(body))


def premise_items_of(doc: Column) -> Column:
    """``body.Items`` of an already parsed reply (VARIANT)."""
    return F.try_variant_get(doc, "$.body.Items", "array<variant>")


def status_items_of(doc: Column) -> Column:
    """``Items`` of an already parsed reply (VARIANT)."""
    return F.try_variant_get(doc, "$.Items", "array<variant>")


def item_field(item: Column, field: str) -> Column:
    """A field of one item as text (a JSON number gives its text), NULL when missing."""
    return F.try_variant_get(item, f"$.{field}", "string")


def premise_item_struct(item: Column) -> Column:
    """The fields of one premise item as a struct of strings."""
    return F.struct(*[item_field(item, src).alias(dst) for src, dst in PREMISE_FIELDS])


def item_messages(items: Column) -> Column:
    """array<string> of each item's message (NULL where an item has none)."""
    return F.transform(items, lambda x: item_field(x, "message"))


def outcome_from_messages(messages: Column) -> Column:
    """struct(kind, message, stops) from the messages of a reply's Items
    (NULL when Items is not an array)."""
    has_null = F.exists(messages, lambda m: m.isNull())
    kind = (
        F.when(messages.isNull(), F.lit("error"))
        .when(F.size(messages) == 0, F.lit("empty"))
        .when(~has_null, F.lit("ok"))
        .otherwise(F.lit("error"))
    )
    message = F.when(kind == "ok", clean_message(F.try_element_at(messages, F.lit(-1))))
    stops = F.coalesce(F.try_element_at(messages, F.lit(1)).isNotNull(), F.lit(False))
    return F.struct(kind.alias("kind"), message.alias("message"), stops.alias("stops"))


def status_outcome(items: Column) -> Column:
    """struct(kind, message, stops) of a status reply's Items (array<variant> or NULL)."""
    return outcome_from_messages(item_messages(items))


def with_status_outcome(df, doc_col: str, out_col: str = "_s"):
    """Add ``out_col`` = status_outcome of the parsed reply in ``doc_col``.

    The messages are computed in their own projection, so they are evaluated
    once per row however many parts of the outcome read them."""
    staged = df.withColumn("_msgs", item_messages(status_items_of(F.col(doc_col))))
    return staged.withColumn(out_col, outcome_from_messages(F.col("_msgs"))).drop("_msgs")


def status_text(
    kind: Column | str,
    message: Column | str,
    empty_text: str = EMPTY_TEXT,
    error_text: str = ERROR_TEXT,
) -> Column:
    """Text stored for a parsed status; never NULL (a missing status is an error)."""
    k = _col(kind)
    return (
        F.when(k == "ok", _col(message))
        .when(k == "empty", F.lit(empty_text))
        .otherwise(F.lit(error_text))
    )


def reply_class(body: Column | str, items: Column) -> Column:
    """Health class of one stored reply: with_items, empty, other_json, not_json or no_body."""
    b = _col(body)
    return (
        F.when(b.isNull(), F.lit("no_body"))
        .when(~is_json(b), F.lit("not_json"))
        .when(items.isNull(), F.lit("other_json"))
        .when(F.size(items) == 0, F.lit("empty"))
        .otherwise(F.lit("with_items"))
    )
