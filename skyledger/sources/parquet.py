"""Read Parquet files and validate them against declared schemas."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import StructType

from skyledger import schemas


class SchemaMismatchError(ValueError):
    """A required column is missing, or a column's type differs from the declared schema."""


def check_schema(
    actual: StructType, expected: StructType, required: Collection[str], path: str
):
    """Raise ``SchemaMismatchError`` on missing required columns or mismatched column types."""
    errors = [f"{name} is missing" for name in required if name not in actual.names]
    for field in expected:
        if field.name in actual.names and actual[field.name].dataType != field.dataType:
            actual_type = actual[field.name].dataType
            expected_type = field.dataType
            errors.append(
                f"{field.name} is {actual_type.simpleString()}, not {expected_type.simpleString()}"
            )
    if errors:
        raise SchemaMismatchError(f"{path}: {'; '.join(errors)}")


def read_parquet(
    spark: SparkSession, path: str, schema: StructType, optional: Collection[str] = ()
) -> DataFrame:
    """Read Parquet files with ``schema``, omitting any ``optional`` columns that they lack.

    Spark would fill any missing column with nulls, so one file footer is validated first.
    """
    file_schema = spark.read.parquet(path).schema
    check_schema(
        file_schema,
        schema,
        [name for name in schema.names if name not in optional],
        path,
    )
    present_columns = [name for name in schema.names if name in file_schema.names]
    return spark.read.schema(schema).parquet(path).selectExpr(*present_columns)


def read_history(spark: SparkSession, layouts: dict[str, str]) -> DataFrame:
    """Union observation files of different schema versions into the current 22-column schema.

    ``layouts`` maps a label, returned in the ``layout`` column, to a path. Columns are matched by
    name, and those missing from older files are null. Every footer is checked for type conflicts,
    and a file that lacks a required column raises an error naming that file.
    """
    required = ("id", *schemas.REQUIRED_COLUMNS)
    history_df = None
    for label, path in layouts.items():
        merged_schema = spark.read.option("mergeSchema", True).parquet(path).schema
        check_schema(merged_schema, schemas.WEATHER_DATA, required, path)
        df = spark.read.schema(schemas.WEATHER_DATA).parquet(path)
        _check_required_not_null(df, required)
        df = df.select(lit(label).alias("layout"), *schemas.WEATHER_DATA.names)
        history_df = df if history_df is None else history_df.unionByName(df)
    return history_df


def _check_required_not_null(df: DataFrame, required: Collection[str]) -> None:
    """Raise on nulls in required columns. Parquet null counts let Spark skip valid files."""
    invalid_df = df.filter(" OR ".join(f"{name} IS NULL" for name in required))
    null_column = coalesce(*(when(col(name).isNull(), name) for name in required))
    if violation := invalid_df.agg(
        F.min(struct("_metadata.file_path", null_column))
    ).first()[0]:
        raise SchemaMismatchError(f"{violation[0]}: {violation[1]} is missing")
