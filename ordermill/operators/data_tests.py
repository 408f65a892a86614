"""Declarative data quality tests for model columns, and the values that fail them."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    inline,
    isnotnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from ordermill import schemas
from ordermill.literals import create_literal_df

DataTestKind = Literal["not_null", "unique", "relationships"]

_TEST_KEY_SCHEMA = schemas.table(
    model=schemas.TEXT, column_name=schemas.TEXT, test=schemas.TEXT
)


@dataclass(frozen=True)
class DataTest:
    """A constraint on one column: ``not_null``, ``unique``, or ``relationships`` to the same column of ``parent``."""

    model: str
    column: str
    test: DataTestKind
    parent: str | None = None

    def __post_init__(self):
        if self.test not in get_args(DataTestKind):
            raise ValueError(f"Unknown kind of data test: {self.test!r}")


def count_failures(
    models: Mapping[str, DataFrame],
    tests: Sequence[DataTest],
    value_counts: Mapping[DataTest, DataFrame] | None = None,
) -> DataFrame:
    """Return one row per test with its ``failures`` count: duplicated values for ``unique``, failing rows otherwise."""
    failures = failing_values(models, tests, value_counts)
    all_tests = create_literal_df(
        failures.sparkSession,
        _TEST_KEY_SCHEMA,
        [(test.model, test.column, test.test) for test in tests],
    )
    failure_count = when(col("test") == "unique", count("row_count")).otherwise(
        F.sum(zeroifnull("row_count"))
    )
    return (
        failures.unionByName(all_tests, allowMissingColumns=True)
        .groupBy(_TEST_KEY_SCHEMA.names)
        .agg(failure_count.alias("failures"))
        .withColumn("passed", col("failures") == 0)
    )


def failing_values(
    models: Mapping[str, DataFrame],
    tests: Sequence[DataTest],
    value_counts: Mapping[DataTest, DataFrame] | None = None,
) -> DataFrame:
    """Return one row per test and failing ``value``, cast to string, with its ``row_count``.

    Each model is scanned once for all its tests, and all tests share one aggregation. A test in ``value_counts`` uses
    those precomputed counts instead of its model. They must include every value that can fail, with its ``row_count``.
    """
    entries_by_model = defaultdict(list)
    entry_dfs = []
    for test_index, test in enumerate(tests):
        if value_counts and test in value_counts:
            entry_dfs.append(
                _explode_entries(
                    value_counts[test],
                    [_build_test_entry(test_index, test, col("row_count"))],
                )
            )
        else:
            entries_by_model[test.model].append(
                _build_test_entry(test_index, test, lit(1))
            )
        if test.parent:
            entries_by_model[test.parent].append(
                _build_test_entry(test_index, test, lit(0))
            )
    entry_dfs += [
        _explode_entries(models[name], entries)
        for name, entries in entries_by_model.items()
    ]
    # Only parent entries have a row count of 0, so a minimum of 0 means the value exists in the parent.
    values = reduce(DataFrame.union, entry_dfs).groupBy("number", "value")
    values = values.agg(F.sum("rows").alias("row_count"), F.min("rows").alias("fewest"))
    key_columns = zip(
        _TEST_KEY_SCHEMA.names,
        zip(*((test.model, test.column, test.test) for test in tests)),
    )
    labelled = values.withColumns(
        {name: get(lit(list(labels)), "number") for name, labels in key_columns}
    )
    is_failure = when(col("test") == "unique", col("row_count") > 1).otherwise(
        col("fewest") > 0
    )
    return labelled.filter(is_failure).select(
        *_TEST_KEY_SCHEMA.names, "value", "row_count"
    )


def _build_test_entry(test_index: int, test: DataTest, row_count: Column) -> Column:
    """Build the struct that a row contributes to a test, or null if the row is irrelevant to it."""
    value = col(test.column).cast("string")
    entry = struct(
        lit(test_index).alias("number"),
        value.alias("value"),
        row_count.cast("bigint").alias("rows"),
    )
    return when(value.isNull() if test.test == "not_null" else value.isNotNull(), entry)


def _explode_entries(model: DataFrame, entries: list[Column]) -> DataFrame:
    return model.select(inline(array(*entries))).filter(isnotnull("number"))
