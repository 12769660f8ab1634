"""Row hashes for change detection on tracked columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SAFE = "safe"
PLAIN = "plain"
PLAIN_SEPARATOR = "||"


def safe_piece(c: Column) -> Column:
    """'<n>:<text>' with n the character count, or 'N' for NULL.

    Length-prefixing makes the concatenation of pieces unambiguous: no value
    can borrow characters from its neighbour, and NULL differs from ''.
    """
    text = c.cast("string")
    return F.when(text.isNull(), F.lit("N")).otherwise(
        F.concat(F.char_length(text).cast("string"), F.lit(":"), text))


def row_hash(columns: Sequence[str | Column], encoding: str = SAFE) -> Column:
    """Lower-case hex SHA-256 of the tracked columns.

    ``safe``: the concatenation of :func:`safe_piece` of each column.
    ``plain``: the columns joined with '||', NULLs skipped (so NULL hashes as ''
    and ('a', NULL) equals (NULL, 'a')); kept for compatibility with hashes
    written that way.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    if encoding == SAFE:
        text = F.concat(*[safe_piece(c) for c in cols])
    elif encoding == PLAIN:
        text = F.concat_ws(PLAIN_SEPARATOR, *[c.cast("string") for c in cols])
    else:
        raise ValueError(f"unknown hash encoding {encoding!r}")
    return F.sha2(text, 256)
