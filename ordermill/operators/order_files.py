"""Parse and validate the lines of daily order files, using each file's own header.

Input rows have ``file_name``, ``line_no`` (1-based) and ``line``. Lines are parsed in parallel across partitions, so
parsing scales regardless of file size or the number of header layouts.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    size,
    transform,
    when,
)

from ordermill import schemas
from ordermill.functions import csv_fields
from ordermill.functions.money import unit_price
from ordermill.operators.joins import lookup, materialize_if_large, anti_join
from ordermill.operators.ordering import rows_before, with_running_aggregates
from ordermill.scratch import materialize

ORDER_FILE_SUFFIX = ".csv"
NUMERIC_COLUMNS = ("customer_id", "product_id", "quantity", "amount")
REQUIRED_COLUMNS = ("order_id", *NUMERIC_COLUMNS, "order_date")


def is_order_file() -> Column:
    return col("file_name").endswith(ORDER_FILE_SUFFIX)


class ParsedFiles:
    """The order files in ``lines``, parsed once and materialized. A file with any invalid line is malformed."""

    def __init__(self, lines: DataFrame):
        self._parsed = materialize(
            _parse_lines(lines).withColumn(
                "line", when(isnotnull("reason"), col("line"))
            )
        )

    def faulty_lines(self) -> DataFrame:
        """Return the ``file_name``, ``line_no``, ``reason`` and raw ``line`` of each invalid line."""
        return self._parsed.filter(isnotnull("reason")).select(
            "file_name", "line_no", "reason", "line"
        )

    def records(self) -> DataFrame:
        """Return the typed records of all files, including malformed ones."""
        return self._parsed.filter("is_record").select(
            "file_name", *schemas.ORDER.names
        )

    def well_formed(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose ``file_name`` refers to a malformed file."""
        return anti_join(df, self.faulty_lines(), "file_name")


def faulty_lines(lines: DataFrame) -> DataFrame:
    """Compute ``ParsedFiles.faulty_lines`` without materializing the records, for callers that don't need them."""
    # Use explode to drop valid lines: a filter would be pushed below the parsing and re-split the line for every field.
    reason = explode(when(isnotnull("reason"), array("reason")))
    return _parse_lines(lines).select(
        "file_name", "line_no", reason.alias("reason"), "line"
    )


def classify_files(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Classify each file as ``ignored``, ``processed`` or ``pending``, and number the pending files in load order."""
    files_df = lines.groupBy("file_name").agg(count("*").alias("line_count"))
    processed_df = (
        ledger.select("file_name").distinct().withColumn("recorded", lit(True))
    )
    status = (
        when(~is_order_file(), "ignored")
        .when(col("recorded"), "processed")
        .otherwise("pending")
    )
    classified_df = files_df.join(processed_df, "file_name", "left").withColumn(
        "status", status
    )
    numbered_df = with_running_aggregates(
        classified_df, ["status", "file_name"], earlier=rows_before(within=["status"])
    )
    position = when(col("status") == "pending", col("earlier") + 1)
    return numbered_df.select(
        "file_name", "status", position.alias("load_position"), "line_count"
    )


def summarize_header_layouts(lines: DataFrame) -> DataFrame:
    """Summarize files and records per distinct header layout, and flag whether it has all required columns."""
    order_lines = lines.filter(is_order_file())
    is_record = (col("line_no") > 1) & (
        csv_fields.strip_carriage_return(col("line")) != ""
    )
    record_counts = order_lines.groupBy("file_name").agg(
        count_if(is_record).alias("records")
    )
    columns = transform(
        "names", lambda name: coalesce(csv_fields.parse_text(name), lit(""))
    )
    is_complete = size(array_except(lit(list(REQUIRED_COLUMNS)), "names")) == 0
    return (
        _parse_headers(order_lines)
        .select("file_name", columns.alias("columns"), is_complete.alias("is_complete"))
        .join(record_counts, "file_name")
        .groupBy("columns", "is_complete")
        .agg(
            count("*").alias("files"),
            F.sum("records").alias("records"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    header = csv_fields.strip_byte_order_mark(
        csv_fields.strip_carriage_return(col("line"))
    )
    return lines.filter(col("line_no") == 1).select(
        "file_name", csv_fields.split_fields(header).alias("names")
    )


def _get_header_layouts(lines: DataFrame) -> DataFrame:
    """Return each file's header column count and the 1-based position of each required column (0 if missing)."""
    positions = [
        array_position("names", name).cast("int").alias(f"{name}_at")
        for name in REQUIRED_COLUMNS
    ]
    return _parse_headers(lines).select(
        "file_name", size("names").alias("width"), *positions
    )


def _parse_lines(all_lines: DataFrame) -> DataFrame:
    lines = all_lines.filter(is_order_file())
    is_header = col("line_no") == 1
    is_complete = least(*[f"{name}_at" for name in REQUIRED_COLUMNS]) > 0
    raw_cols = {name: col(f"{name}_text") for name in REQUIRED_COLUMNS}
    numeric_text = {
        name: when(col("is_plain") & (raw_cols[name] != ""), raw_cols[name])
        for name in NUMERIC_COLUMNS
    }

    def is_invalid(name: str) -> Column:
        return (raw_cols[name] != "") & isnull(name)

    reason = (
        when(is_header & ~is_complete, "missing_column")
        .when(~col("is_record"), None)
        .when(size("fields") > col("width"), "surplus_fields")
        .when(greatest(*map(is_invalid, NUMERIC_COLUMNS)), "bad_number")
        .when(is_invalid("order_date"), "bad_date")
    )
    return (
        lookup(
            lines,
            materialize_if_large(_get_header_layouts(lines)),
            "file_name",
            "inner",
        )
        .withColumn("content", csv_fields.strip_carriage_return(col("line")))
        .withColumn("is_record", ~is_header & is_complete & (col("content") != ""))
        .withColumn("fields", csv_fields.split_fields(col("content")))
        .withColumns(
            {
                f"{name}_text": get("fields", col(f"{name}_at") - 1)
                for name in REQUIRED_COLUMNS
            }
        )
        .withColumn(
            "is_plain",
            csv_fields.are_plain_numbers(*[raw_cols[name] for name in NUMERIC_COLUMNS]),
        )
        .withColumns(
            {
                "order_id": csv_fields.parse_text(raw_cols["order_id"]),
                "customer_id": csv_fields.parse_integer(
                    numeric_text["customer_id"], "bigint"
                ),
                "product_id": csv_fields.parse_integer(
                    numeric_text["product_id"], "bigint"
                ),
                "quantity": csv_fields.parse_integer(numeric_text["quantity"], "int"),
                "amount": csv_fields.parse_double(numeric_text["amount"]),
                "order_date": csv_fields.parse_date(raw_cols["order_date"]),
            }
        )
        .withColumn(
            "unit_price", unit_price("amount", numeric_text["quantity"].cast("double"))
        )
        .select(
            "file_name",
            "line_no",
            "is_record",
            *schemas.ORDER.names,
            reason.alias("reason"),
            "line",
        )
    )
