"""Column expressions: lookup keys, text cleaning and reply parsing."""

from .keys import city_key, lookup_key, null_aware_lookup_key, part_state, strict_lookup_key
from .replies import (
    is_json,
    premise_item_struct,
    premise_items,
    reply_class,
    status_items,
    status_outcome,
    status_text,
)
from .text import clean_address, clean_message, form_encode

__all__ = [
    "city_key",
    "clean_address",
    "clean_message",
    "form_encode",
    "is_json",
    "lookup_key",
    "null_aware_lookup_key",
    "part_state",
    "premise_item_struct",
    "premise_items",
    "reply_class",
    "status_items",
    "status_outcome",
    "status_text",
    "strict_lookup_key",
]
