"""Create small DataFrames from driver-side values, such as fitted coefficients."""

from collections.abc import Collection, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_small_dataframe(
    spark: SparkSession, rows: Collection[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame via Arrow, so that Spark knows its size and can read it without Python workers."""
    column_names = StructType.fromDDL(schema).names
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(column_names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
