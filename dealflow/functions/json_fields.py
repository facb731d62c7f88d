"""Strict parsing of JSON responses into typed columns.

Spark's variant parser handles nearly all responses. It rejects valid JSON with duplicate keys, very deep nesting or
huge strings, so rejected input falls back to a Python parser. Results are independent of the session configuration.
"""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from dealflow.functions.evaluation import prevent_filter_pushdown
from dealflow.functions.json_values import parse_object, make_converter


def with_json_fields(
    df: DataFrame, output_col: str, text: Column, schema_ddl: str
) -> DataFrame:
    """Parse `text` into a struct column matching `schema_ddl`, or null if it is not exactly one complete JSON object.

    Missing fields and type mismatches become null: fractional and quoted numbers are not coerced to integers.
    Array elements of the wrong type are dropped.

    Spark stops parsing after the first value and ignores trailing content. To detect it, the text is wrapped
    in a JSON array whose second element must parse as the text's own checksum.
    """
    schema = StructType.fromDDL(schema_ddl)
    checksum = F.xxhash64(text)
    parsed_array = F.col("_list")
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]")
    )
    is_object = F.ltrim(text, F.lit(" \t\r\n")).startswith("{")
    is_complete = F.try_variant_get(parsed_array, "$[1]", "bigint") == checksum
    variants = F.when(
        is_complete,
        F.try_variant_get(
            parsed_array, "$[0]", _with_variant_leaves(schema).simpleString()
        ),
    )
    parsed_df = (
        df.withColumn("_list", F.when(is_object, F.try_parse_json(wrapped)))
        .withColumn("_shaped", prevent_filter_pushdown(variants))
        .withColumn(
            "_read",
            prevent_filter_pushdown(_cast_variant_strict(F.col("_shaped"), schema)),
        )
    )
    fallback_text = F.when(F.col("_read").isNull() & is_object, text)
    result = F.coalesce("_read", _build_parser_udf(schema)(fallback_text))
    return parsed_df.withColumn(output_col, prevent_filter_pushdown(result)).drop(
        "_list", "_shaped", "_read"
    )


def _with_variant_leaves(data_type: DataType) -> DataType:
    """Replace leaf types with variants, because Spark's casts would coerce between numbers and strings."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, _with_variant_leaves(field.dataType))
                for field in data_type
            ]
        )
    return (
        ArrayType(_with_variant_leaves(data_type.elementType))
        if isinstance(data_type, ArrayType)
        else VariantType()
    )


def _cast_variant_strict(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = (
            _cast_variant_strict(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(data_type, ArrayType):
        return F.array_compact(
            F.transform(
                value,
                lambda element: _cast_variant_strict(element, data_type.elementType),
            )
        )
    json_type = "STRING" if isinstance(data_type, StringType) else "BIGINT"
    return F.when(F.schema_of_variant(value) == json_type, value.try_cast(data_type))


def _build_parser_udf(schema: StructType) -> Callable[[Column], Column]:
    convert = make_converter(schema)
    arrow_type = to_arrow_type(schema)

    def parse_json_fallback(texts: pa.Array) -> pa.Array:
        return pa.array(
            [text and convert(parse_object(text)) for text in texts.to_pylist()],
            arrow_type,
        )

    return F.arrow_udf(parse_json_fallback, schema)
