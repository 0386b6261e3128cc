"""Helpers for creating DataFrames and conforming them to a schema."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so joins with it are optimized away."""
    return spark.createDataFrame([], schema).limit(0)


def create_single_row_df(spark: SparkSession) -> DataFrame:
    """Return a DataFrame with one row and no columns, for selecting literals."""
    return spark.range(0, 1, 1, 1).select()


def conform_to_schema(
    rows: DataFrame, schema: StructType, **constants: object
) -> DataFrame:
    """Conform ``rows`` to ``schema``. ``constants`` override columns; missing columns are null."""
    source_types = dict(rows.dtypes)
    target_types = {field.name: field.dataType.simpleString() for field in schema}
    cast_columns = {
        name: (col(name) if name in source_types else lit(None)).cast(data_type)
        for name, data_type in target_types.items()
        if source_types.get(name) != data_type
    }
    cast_columns |= {
        name: lit(value).cast(target_types[name]) for name, value in constants.items()
    }
    return rows.withColumns(cast_columns).select(*target_types)


def collect_distinct_dates(
    rows: DataFrame, date_column: str = "run_date"
) -> list[date]:
    """Collect the distinct dates in ``rows``. Dates have low cardinality, so the result is small."""
    return [row[0] for row in rows.select(date_column).distinct().collect()]
