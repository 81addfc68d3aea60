"""Parsing and validation of the nightly experiment files, which have ten tab-separated, unquoted columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accountlens.functions.predicates import null_as_false
from accountlens.sources.schemas import COLUMNS, EXPERIMENTS

OK = "ok"
FIELDS = COLUMNS[EXPERIMENTS]

# Expected formats for nulls, IDs, numbers and timestamps. Spark's casts alone are too permissive.
NULL_FIELD = r"\N"
ID_PATTERN = r"[0-9]{1,18}"
NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\.[0-9]{6}"


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into a validation ``verdict`` and typed ``FIELDS``, which are null for invalid lines."""
    parts = F.col("_parts")
    raw_fields = {
        name: F.nullif(F.get(parts, index), F.lit(NULL_FIELD))
        for index, name in enumerate(FIELDS)
    }
    created = raw_fields["created_gae"]
    is_valid_timestamp = (
        _matches(created, TIMESTAMP_PATTERN)
        & created.try_cast("timestamp_ntz").isNotNull()
    )
    verdict = (
        F.when(~null_as_false(F.array_size(parts) == len(FIELDS)), "bad_shape")
        .when(
            ~null_as_false(
                _matches(raw_fields["experiment_id"], ID_PATTERN)
                & _matches(raw_fields["account_id"], ID_PATTERN)
            ),
            "bad_id",
        )
        .when(
            ~_matches(raw_fields["percentage_included"], NUMBER_PATTERN), "bad_number"
        )
        .when(created.isNotNull() & ~is_valid_timestamp, "bad_time")
        .otherwise(OK)
    )
    typed_fields = {
        name: F.when(F.col("verdict") == OK, raw_fields[name].try_cast(FIELDS[name]))
        for name in FIELDS
    }
    split_df = lines_df.withColumn(
        "_parts", _prevent_inlining(F.split("raw_line", "\t"))
    )
    return (
        split_df.withColumn("verdict", _prevent_inlining(verdict))
        .withColumns(typed_fields)
        .drop("_parts")
    )


def _prevent_inlining(column: Column) -> Column:
    """Wrap ``column`` in a generator so that Spark does not inline its expression into every filter that uses it."""
    return F.explode(F.array(column))


def _matches(column: Column, pattern: str) -> Column:
    return column.rlike(rf"\A{pattern}\z")
