"""Read extracts and validate them against their declared schemas."""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from itertools import islice

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from accountlens.sources.folders import parquet_has_columns, list_names
from accountlens.sources.schemas import COLUMNS, REPORT_TABLES, schema_of


class ExtractError(ValueError):
    """Raised when an extract is missing, lacks a declared column, or has a column of the wrong type."""


@dataclass(frozen=True)
class Extracts:
    """Reader for the extracts in ``folder``, each a Parquet file or directory named ``<table>.parquet``.

    ``extracts[table]`` reads the table with its declared schema, without deduplicating. Spark would read a missing
    column as nulls, so a table that lacks one raises an ``ExtractError`` on first access.
    """

    spark: SparkSession
    folder: str
    substitutes: Mapping[str, DataFrame] = field(default_factory=dict)
    _used: set[str] = field(default_factory=set, repr=False, compare=False)

    def __getitem__(self, table: str) -> DataFrame:
        if table in self.substitutes:
            return self.substitutes[table].select(*COLUMNS[table])
        df = self.spark.read.schema(schema_of(table)).parquet(self.path(table))
        if table not in self._used:
            # Partition columns are not in the file footer, so fall back to full validation if a column seems missing.
            if not all(
                parquet_has_columns(self.spark, file, COLUMNS[table])
                for file in islice(df._jdf.inputFiles(), 1)
            ):
                self.check([table])
            self._used.add(table)
        return df

    def path(self, table: str) -> str:
        """Return the storage path of ``table``."""
        return f"{self.folder}/{table}.parquet"

    def present(self) -> list[str]:
        """List the declared tables that exist in ``folder``."""
        names = list_names(self.spark, self.folder)
        return [table for table in COLUMNS if f"{table}.parquet" in names]

    def with_table(self, table: str, df: DataFrame) -> "Extracts":
        """Return a copy with ``table`` overridden by ``df``."""
        return replace(self, substitutes={**self.substitutes, table: df})

    def check(self, tables: Iterable[str] = REPORT_TABLES) -> "Extracts":
        """Validate schemas from footers only; raise an ``ExtractError`` listing all missing tables and mismatches."""
        errors = [error for table in tables for error in self._faults(table)]
        if errors:
            raise ExtractError("; ".join(errors))
        return self

    def _faults(self, table: str) -> Iterator[str]:
        try:
            actual_types = dict(self.spark.read.parquet(self.path(table)).dtypes)
        except AnalysisException as error:
            yield f"table {table} cannot be read from {self.path(table)} ({error.getCondition()})"
            return
        for column, expected_type in COLUMNS[table].items():
            if column not in actual_types:
                yield f"column {table}.{column} is missing"
            elif actual_types[column] != expected_type:
                yield f"column {table}.{column} is {actual_types[column]}, not {expected_type}"
