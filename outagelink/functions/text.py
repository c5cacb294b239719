"""Text cleaning and request encoding as native Column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters kept in a returned premise address: ASCII letters, digits, space,
# newline and the dot.
ADDRESS_KEEP = r"[^a-zA-Z0-9 \n.]"

# Characters kept in a status message: printable ASCII (space to tilde), tab,
# newline, carriage return, vertical tab and form feed.
MESSAGE_KEEP = r"[^\x20-\x7E\t\n\r\x0B\x0C]"

# The six-character text of an escaped no-break space, which the service
# sometimes sends literally inside a message.
ESCAPED_NBSP = "\\u00a0"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_address(c: Column | str) -> Column:
    """Delete every character except ASCII letters, digits, space, newline and '.'.
    Accented letters are deleted, not folded; nothing is trimmed."""
    return F.regexp_replace(_col(c), ADDRESS_KEEP, "")


def clean_message(c: Column | str) -> Column:
    """Turn the literal text ``\\u00a0`` into a space, then delete all but
    printable ASCII and the ASCII whitespace controls.  A real no-break space
    is deleted, not replaced."""
    return F.regexp_replace(F.replace(_col(c), F.lit(ESCAPED_NBSP), F.lit(" ")), MESSAGE_KEEP, "")


def form_encode(c: Column | str) -> Column:
    """application/x-www-form-urlencoded UTF-8 encoding: letters, digits and
    ``.-*_`` kept, space as '+', every other byte as upper-case %XX."""
    return F.url_encode(_col(c))
