"""Expressions for free-text columns."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, col, isnull, lit

# Unicode whitespace, as a regex character class and as literal characters.
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_WHITESPACE_CHARS = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace. By default, Spark's ``trim`` only removes ASCII spaces."""
    return btrim(text, lit(_WHITESPACE_CHARS))


def nulls_last(*columns: str) -> list[Column]:
    """Build struct fields that sort by ``columns`` in ascending order with nulls last.

    Struct ordering puts nulls first, so ``min`` and ``min_by`` need these fields to prefer non-null values.
    """
    return [
        field
        for name in columns
        for field in (isnull(name).alias(f"{name}_is_null"), col(name))
    ]
