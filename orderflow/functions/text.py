"""Text normalization."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, when

# Unicode space separators (category Zs). Excludes tabs and line breaks.
SPACE_SEPARATORS = "\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"


def normalize_text(text: Column, usual: Sequence[str] = ()) -> Column:
    """Lowercase ``text`` and trim leading and trailing space separators.

    ``usual`` lists common, already normalized values for a fast path: matching is far cheaper than normalizing.
    """
    return when(text.isin(*usual), text).otherwise(
        btrim(lower(text), lit(SPACE_SEPARATORS))
    )


def whole(pattern: str) -> str:
    """Anchor ``pattern`` so that it must match the entire string."""
    return rf"\A(?:{pattern})\z"


def padded(pattern: str) -> str:
    """Anchor ``pattern`` like :func:`whole`, allowing leading and trailing ASCII whitespace."""
    return whole(rf"\s*+(?:{pattern})\s*+")
