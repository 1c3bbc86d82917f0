"""Strict JSON parsing and schema validation.

On its own, ``from_json`` ignores trailing content, returns partial results for truncated
documents, and coerces numbers and objects in string fields to strings.
"""

from functools import reduce
from operator import or_
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from civitide.functions import ColumnOrName

_MARKER = f"m{uuid4().hex}"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "faulty",
}


def parse_document(text: ColumnOrName, schema: StructType) -> Column:
    """Parse ``text`` into a struct for :func:`extract_document` and the checks below.

    The text is wrapped as the first element of a two-element array. The array's field name and the
    sentinel element's key are random, so the input cannot inject an element or close the array and
    open another. The result is a single-row generator because Spark inlines a plain expression
    into every filter that references it, which would repeat the parsing.
    """
    body_schema = _strings_to_variants(schema)
    item_type = StructType([*body_schema, StructField(_MARKER, BooleanType())])
    wrapper_schema = StructType(
        [
            StructField(_MARKER, ArrayType(item_type)),
            StructField("faulty", StringType()),
        ]
    )
    wrapped = F.concat(
        F.lit(f'{{"{_MARKER}":['), text, F.lit(f',{{"{_MARKER}":true}}]}}')
    )
    # Evaluated only if the text is not a complete object: it may still be a valid array or scalar.
    fallback_array = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(f',"{_MARKER}"]'))
    )
    is_complete_value = F.try_variant_get(fallback_array, "$[1]", "string") == _MARKER

    def unwrap(parsed: Column) -> Column:
        body, sentinel = (F.get(parsed[_MARKER], index) for index in (0, 1))
        return F.struct(
            body.dropFields(_MARKER).alias("body"),
            F.coalesce(sentinel[_MARKER], is_complete_value).alias("ended"),
            parsed["faulty"].alias("faulty"),
        )

    return F.explode(
        F.transform(
            F.array(F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)), unwrap
        )
    )


def is_complete(parsed: Column) -> Column:
    """Return whether the input was exactly one complete JSON value."""
    return parsed["ended"].eqNullSafe(True)


def is_well_typed(parsed: Column, schema: StructType) -> Column:
    """Return whether the input was complete and every schema field is null or correctly typed."""
    has_type_mismatch = F.coalesce(
        _has_mistyped_string(parsed["body"], schema), F.lit(False)
    )
    return is_complete(parsed) & parsed["faulty"].isNull() & ~has_type_mismatch


def extract_document(parsed: Column, schema: StructType) -> Column:
    """Cast the parsed document to ``schema``. Mistyped numbers, arrays and objects are null."""
    return parsed["body"].cast(schema)


def extract_value(parsed_column: str, schema: StructType, path: str) -> Column:
    """Extract the string or number at a dotted path, or null if it is missing or mistyped."""
    data_type = reduce(
        lambda parent, name: parent[name].dataType, path.split("."), schema
    )
    value_sql = f"{parsed_column}.body.{path}"
    if isinstance(data_type, StringType):
        value_sql = (
            f"IF(schema_of_variant({value_sql}) = 'STRING', string({value_sql}), NULL)"
        )
    return F.expr(value_sql)


def _strings_to_variants(data_type: DataType) -> DataType:
    """Recursively replace string types with variants, which preserve the original JSON type."""
    if isinstance(data_type, StructType):
        return StructType(
            [StructField(f.name, _strings_to_variants(f.dataType)) for f in data_type]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(_strings_to_variants(data_type.elementType))
    return VariantType() if isinstance(data_type, StringType) else data_type


def _has_mistyped_string(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields_with_strings = [
            f for f in data_type if _strings_to_variants(f.dataType) != f.dataType
        ]
        checks = (
            _has_mistyped_string(value[f.name], f.dataType) for f in fields_with_strings
        )
        return reduce(or_, checks, F.lit(False))
    if isinstance(data_type, ArrayType):
        return F.exists(
            value, lambda element: _has_mistyped_string(element, data_type.elementType)
        )
    return ~F.schema_of_variant(value).isin("STRING", "VOID")
