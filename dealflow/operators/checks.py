"""Declarative data quality checks.

A model declares its columns, and each column declares its checks. A check returns its violations and passes
if there are none.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.operators.skew import salted_join
from dealflow.session import create_literal_df

Tables = Mapping[str, DataFrame]


class Check(Protocol):
    """A column-level validation rule. `tables` maps model names to DataFrames for cross-table checks."""

    name: ClassVar[str]

    def offenders(self, df: DataFrame, column: str, tables: Tables) -> DataFrame:
        """Return one row per violation."""


@dataclass(frozen=True)
class NotNull:
    """Report one violation per row where the column is null."""

    name: ClassVar[str] = "not_null"

    def offenders(self, df: DataFrame, column: str, tables: Tables) -> DataFrame:
        return df.filter(F.col(column).isNull())


@dataclass(frozen=True)
class Unique:
    """Report one violation per duplicated non-null value."""

    name: ClassVar[str] = "unique"

    def offenders(self, df: DataFrame, column: str, tables: Tables) -> DataFrame:
        return find_duplicate_values(df, column)


@dataclass(frozen=True)
class AcceptedValues:
    """Report one violation per distinct non-null value that is not in `values`."""

    values: Sequence[str]
    name: ClassVar[str] = "accepted_values"

    def offenders(self, df: DataFrame, column: str, tables: Tables) -> DataFrame:
        return _count_occurrences(df.filter(~F.col(column).isin(*self.values)), column)


@dataclass(frozen=True)
class Relationship:
    """Report one violation per row whose non-null foreign key is missing from the referenced model's column."""

    model: str
    column: str
    name: ClassVar[str] = "relationships"

    def offenders(self, df: DataFrame, column: str, tables: Tables) -> DataFrame:
        parent_keys_df = (
            tables[self.model].select(F.col(self.column).alias(column)).distinct()
        )
        return salted_join(
            df.filter(F.col(column).isNotNull()), parent_keys_df, column, "left_anti"
        )


@dataclass(frozen=True)
class Field:
    """A documented column. `personal` flags personal data (PII)."""

    name: str
    description: str
    checks: Sequence[Check] = ()
    personal: bool = False


@dataclass(frozen=True)
class Model:
    """A named table with its documented columns."""

    name: str
    fields: Sequence[Field]

    def checks(self, check_type: type = object) -> Iterator[tuple[str, Check]]:
        """Yield `(column, check)` pairs, optionally filtered by check type."""
        for field in self.fields:
            yield from (
                (field.name, check)
                for check in field.checks
                if isinstance(check, check_type)
            )

    def described(self, df: DataFrame) -> DataFrame:
        """Select the model's columns and attach descriptions as metadata that Parquet and the catalog preserve."""
        return df.select(
            *(
                F.col(field.name).alias(
                    field.name,
                    metadata={
                        "comment": field.description,
                        "personal_data": field.personal,
                    },
                )
                for field in self.fields
            )
        )


def find_duplicate_values(
    df: DataFrame, column: str, with_null: bool = False
) -> DataFrame:
    """Return duplicated values and their `occurrences`. Nulls are ignored unless `with_null` is set."""
    filtered_df = df if with_null else df.filter(F.col(column).isNotNull())
    return _count_occurrences(filtered_df, column).filter(F.col("occurrences") > 1)


def find_null_violations(model: Model, df: DataFrame) -> DataFrame:
    """Return each row once per failed not-null check, identified by `column_name`, using a single scan."""
    null_column_names = [
        F.when(F.isnull(column), column) for column, _ in model.checks(NotNull)
    ]
    invalid_df = df.filter(F.coalesce(*null_column_names).isNotNull())
    return invalid_df.withColumn(
        "column_name", F.explode(F.array(*null_column_names))
    ).filter(F.isnotnull("column_name"))


def check_report(models: Sequence[Model], tables: Tables) -> DataFrame:
    """Return one row per declared check, with `model`, `column_name`, `check_name`, `failures` and `passed`."""
    spark = tables[models[0].name].sparkSession
    declared_checks = [
        (model.name, column, check.name, 0)
        for model in models
        for column, check in model.checks()
    ]
    zero_counts_df = create_literal_df(
        spark,
        declared_checks,
        "model string, column_name string, check_name string, failures int",
    )
    return (
        reduce(
            DataFrame.union,
            (
                failures_df
                for model in models
                for failures_df in _find_failures(model, tables)
            ),
            zero_counts_df,
        )
        .groupBy("model", "column_name", "check_name")
        .agg(F.sum("failures").alias("failures"))
        .withColumn("passed", F.col("failures") == 0)
    )


def _find_failures(model: Model, tables: Tables) -> Iterator[DataFrame]:
    """Yield DataFrames with one row per violation. Not-null checks share a scan; others read only their column."""
    df = tables[model.name]
    if any(model.checks(NotNull)):
        yield find_null_violations(model, df).select(
            F.lit(model.name), "column_name", F.lit(NotNull.name), F.lit(1)
        )
    for column, check in model.checks():
        if not isinstance(check, NotNull):
            violations_df = check.offenders(df.select(column), column, tables)
            yield violations_df.select(*map(F.lit, (model.name, column, check.name, 1)))


def _count_occurrences(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(column).agg(F.count("*").alias("occurrences"))
