"""String cleaning. Comparisons are otherwise exact: sensitive to case, padding and Unicode normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITESPACE_CHARS = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: str) -> Column:
    """Remove leading and trailing Unicode whitespace from ``text``."""
    return F.expr(f"btrim({text}, '{WHITESPACE_CHARS}')")


def clean_text(text: str) -> Column:
    """Trim ``text``, replacing null with an empty string."""
    return trim_whitespace(f"coalesce({text}, '')")


def concat_ws_strict(separator: str, *parts: str) -> Column:
    """Concatenate ``parts`` with ``separator``. Unlike ``concat_ws``, return null if any part is null."""
    separator_col = F.lit(separator)
    return F.concat(
        *[col for part in parts for col in (separator_col, F.expr(part))][1:]
    )
