"""Expressions for splitting a CSV line and strictly parsing its fields.

Spark's CSV reader maps fields by position and needs one schema for all files. Each order file has its own header,
and a malformed line must be reported with the reason it failed, so order files are parsed with these expressions.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    coalesce,
    concat,
    concat_ws,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substr,
    when,
)

# Matches a comma and captures the next field: its quoted content, or else everything up to the next comma.
_FIELD_PATTERN = r',"?((?<=")(?:[^"]++|"")*+(?="(?:,|\z))|(?<=,)[^,]*+)'
_OPTIONAL_NUMBER_PATTERN = r"(?:-?[0-9]++(?:\.[0-9]++)?)?"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_BYTE_ORDER_MARK = "\ufeff"


def strip_carriage_return(line: Column) -> Column:
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def strip_byte_order_mark(line: Column) -> Column:
    return when(line.startswith(_BYTE_ORDER_MARK), substr(line, lit(2))).otherwise(line)


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip their enclosing quotes. Lines without quotes skip the regex."""
    quoted_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), quoted_fields).otherwise(split(line, ","))


def parse_text(field: Column) -> Column:
    """Unescape doubled quotes, returning null for an empty field."""
    return when(field != "", replace(field, lit('""'), lit('"')))


def are_plain_numbers(*fields: Column) -> Column:
    """Check that every field is null, empty or a plain decimal. A single regex match is cheaper than one per field.

    Spark's casts would also accept exponents, plus signs, spaces and literals like ``NaN``.
    """
    joined = concat_ws(",", *[coalesce(field, lit("")) for field in fields])
    return joined.rlike(rf"\A{','.join([_OPTIONAL_NUMBER_PATTERN] * len(fields))}\z")


def parse_double(plain_number: Column) -> Column:
    """Parse a number as a double, returning null on overflow."""
    number = plain_number.try_cast("double")
    return when(F.abs(number) < float("inf"), number)


def parse_integer(plain_number: Column, data_type: str) -> Column:
    """Parse a number as an integer with half-even rounding, returning null if it overflows ``data_type``."""
    rounded = bround(plain_number.try_cast("decimal(38,19)")).try_cast(data_type)
    return when(plain_number.contains("."), rounded).otherwise(
        plain_number.try_cast(data_type)
    )


def parse_date(field: Column) -> Column:
    """Parse a valid ``yyyy-MM-dd`` date, returning null for anything else."""
    return when(field.rlike(_DATE_PATTERN), field.try_cast("date"))
