"""Parse untrusted JSON as VARIANT to distinguish missing fields, nulls and type mismatches.

``with_parsed_json`` parses a body once into the ``document`` column. Functions that take a path,
such as ``.daily.sunrise[0]``, read from it; those that take a column operate on an extracted value.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    lit,
    schema_of_variant,
    substring,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType

from skyledger import schemas
from skyledger.functions import text
from skyledger.functions.evaluation import with_columns_computed_once
from skyledger.functions.numbers import finite_or_null
from skyledger.session import configure

# Maps the first two letters of a Spark variant type name to the JSON type name.
_JSON_TYPES = (
    "VO:null,BO:boolean,BI:number,DE:number,DO:number,ST:string,AR:array,OB:object"
)


def with_parsed_json(df: DataFrame, body: Column) -> DataFrame:
    """Add a parsed ``document`` column, which is null unless ``body`` is exactly one JSON object.

    Spark's parser ignores trailing content after the first value. To detect it, the body is parsed
    as the array ``[body, checksum]``, and the second element must match the checksum.
    """
    configure(df.sparkSession)
    checksum = xxhash64(body)
    wrapped_json = concat(lit("["), body, lit(","), checksum.cast("string"), lit("]"))
    checksum_matches = try_variant_get("document", "$[1]", "bigint") == checksum
    parsed_df = with_columns_computed_once(df, document=try_parse_json(wrapped_json))
    return parsed_df.withColumn(
        "document", when(checksum_matches & is_object(""), col("document"))
    )


def _read(path: str, data_type: str) -> Column:
    return F.expr(f"try_variant_get(document, '$[0]{path}', '{data_type}')")


def value_at(path: str) -> Column:
    """Return the variant at ``path``. The result is SQL null only if the path is missing."""
    return _read(path, "variant")


def text_at(path: str) -> Column:
    """Return the string at ``path``, or JSON text for other types; null if missing or JSON null."""
    return _read(path, "string")


def elements_at(path: str) -> Column:
    """Return the array elements at ``path``, or null if the value is not an array."""
    return _read(path, "array<variant>")


def is_object(path: str) -> Column:
    """Check whether the value at ``path`` is a JSON object."""
    return _read(path, "struct<>").isNotNull()


def member_types(path: str) -> Column:
    """Map each key of the object at ``path`` to the ``json_type`` of its value."""
    return transform_values(
        _read(path, "map<string, variant>"), lambda _, value: json_type(value)
    )


def json_type(value: Column) -> Column:
    """Return 'null', 'boolean', 'number', 'string', 'array' or 'object'; SQL null if missing."""
    return F.expr(f"str_to_map('{_JSON_TYPES}')")[_type_code(value)]


def _type_code(value: Column) -> Column:
    return substring(schema_of_variant(value), 1, 2)


def number(value: Column) -> Column:
    """Cast a JSON number to double. Other values, including numeric strings, become null."""
    return when(_type_code(value).isin("BI", "DE", "DO"), value.try_cast("double"))


def with_measures(
    df: DataFrame, paths: Mapping[str, str], data_types: Mapping[str, DataType]
) -> DataFrame:
    """Add a double or int column per path, plus ``absent_values`` and ``invalid_values`` counts.

    Nulls, in-range numbers and their string forms are valid. For int columns, numbers are rounded
    half away from zero, but strings must represent an integer. Each step is a separate projection
    so that the next step does not recompute its expressions at every reference.
    """
    raw_cols = {name: col(f"_{name}") for name in paths}
    parsed_cols = {
        name: _parse_measure(raw_cols[name], data_types[name]) for name in paths
    }
    finite_cols = {
        name: finite_or_null(col(name))
        for name in paths
        if data_types[name] == schemas.DOUBLE
    }
    absent_flags = (f"int(_{name} IS NULL)" for name in paths)
    invalid_flags = (
        f"int({name} IS NULL AND _{name}::string IS NOT NULL)" for name in paths
    )
    count_exprs = {
        "absent_values": " + ".join(absent_flags),
        "invalid_values": " + ".join(invalid_flags),
    }
    return (
        df.withColumns({f"_{name}": value_at(path) for name, path in paths.items()})
        .withColumns(parsed_cols)
        .withColumns(finite_cols)
        .withColumns({name: F.expr(expr) for name, expr in count_exprs.items()})
        .drop(*(f"_{name}" for name in paths))
    )


def _parse_measure(value: Column, data_type: DataType) -> Column:
    trimmed_text = btrim(value.cast("string"), lit(" \t\r\n"))
    if data_type == schemas.DOUBLE:
        return coalesce(number(value), text.to_number(trimmed_text))
    return coalesce(F.round(number(value)).try_cast("int"), text.to_int(trimmed_text))
