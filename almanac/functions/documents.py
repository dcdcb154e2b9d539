"""Parse JSON feed documents in which any nesting level may be missing or invalid.

The variant type keeps field names case-sensitive and values typed. Casting a variant to a nested type
sets only the fields with mismatched types to null.

Spark's parsers stop after the first value and ignore trailing content. To detect it, the input is parsed
as the first element of an array whose second element holds a checksum of the input (the ``seal``). The
checksum appears at that position only if the input was exactly one JSON value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almanac.functions.numbers import parse_number_sql

# Maps the Spark types of parsed JSON values to JSON type names.
JSON_TYPE_NAMES = {
    "VOID": "null",
    "STRING": "text",
    "BIGINT": "number",
    "DECIMAL": "number",
    "DOUBLE": "number",
    "BOOLEAN": "boolean",
    "OBJECT": "object",
    "ARRAY": "array",
}

# Schema of the fields to extract: a dict for an object, a single-element list for an array,
# and a Spark type name for a leaf value.
JsonSchema = str | list | dict

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def parse_json_body(
    rows: DataFrame, shape: dict[str, JsonSchema] | None = None
) -> DataFrame:
    """Parse ``body`` into a new ``document`` column, which is null unless the entire body is valid JSON.

    Without ``shape``, the result is a variant holding any JSON value. With it, the result is a struct and
    the body must be an object; fields that don't match the schema become null, and doubles may be numeric
    strings. For duplicate keys the last value is kept, which requires :func:`almanac.session.prepare_session`.
    """
    # Most bodies match the schema and can use from_json, which is several times faster. Only those
    # that it rejects fall back to variant parsing.
    document_sql = (
        _parse_via_variant_sql("variant")
        if shape is None
        else f"coalesce({_parse_strict_sql(shape)}, {_parse_lenient_sql(shape)})"
    )
    # Wrap the expression in a generator so that it is evaluated once, not per downstream reference.
    return rows.selectExpr("*", f"explode_outer(array({document_sql})) AS document")


def json_type(value: str) -> Column:
    """Return a variant's JSON type: ``null``, ``text``, ``number``, ``boolean``, ``object`` or ``array``."""
    map_entries = ", ".join(
        f"'{spark_type[:3]}', '{type_name}'"
        for spark_type, type_name in JSON_TYPE_NAMES.items()
    )
    return F.expr(f"map({map_entries})[left(schema_of_variant({value}), 3)]")


def json_scalar_to_string(value: str) -> Column:
    """Cast a JSON string, number or boolean to a string; return null for anything else."""
    return F.expr(
        f"if(contains(schema_of_variant({value}), '<'), NULL, string({value}))"
    )


def to_spark_type(shape: JsonSchema, double_as: str = "double") -> str:
    """Convert a ``JsonSchema`` to a Spark DDL type string."""
    if isinstance(shape, dict):
        fields = ", ".join(
            f"`{name}`: {to_spark_type(field_schema, double_as)}"
            for name, field_schema in shape.items()
        )
        return f"struct<{fields}>"
    if isinstance(shape, list):
        return f"array<{to_spark_type(shape[0], double_as)}>"
    return double_as if shape == "double" else shape


def _let_sql(name: str, value: str, result: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``result``."""
    return f"transform(array({value}), {name} -> {result})[0]"


def _parse_via_variant_sql(spark_type: str) -> str:
    pair_sql = "try_parse_json(concat('[', body, ',', xxhash64(body), ']'))"
    checksum_matches = "try_variant_get(pair, '$[1]', 'bigint') = xxhash64(body)"
    return _let_sql(
        "pair",
        pair_sql,
        f"if({checksum_matches}, try_variant_get(pair, '$[0]', '{spark_type}'), NULL)",
    )


def _parse_strict_sql(shape: dict[str, JsonSchema]) -> str:
    wrapped_json = (
        """concat('{"sealed_pair": [', body, ', {"seal": ', xxhash64(body), '}]}')"""
    )
    schema = to_spark_type(
        {"sealed_pair": [{**shape, "seal": "bigint"}], "misfit": "string"}
    )
    options = ", ".join(
        f"'{name}', '{value}'" for name, value in STRICT_JSON_OPTIONS.items()
    )
    is_valid = (
        "parsed.misfit IS NULL AND get(parsed.sealed_pair, 1).seal = xxhash64(body)"
    )
    validated_sql = _let_sql(
        "parsed",
        f"from_json({wrapped_json}, '{schema}', map({options}))",
        f"if({is_valid}, parsed.sealed_pair[0], NULL)",
    )
    return _let_sql(
        "root",
        validated_sql,
        _nullable_struct_sql("root", {name: f"root.{name}" for name in shape}),
    )


def _parse_lenient_sql(shape: dict[str, JsonSchema]) -> str:
    return _let_sql(
        "root",
        _parse_via_variant_sql(to_spark_type(shape, double_as="string")),
        _cast_doubles_sql("root", shape),
    )


def _cast_doubles_sql(value: str, shape: JsonSchema) -> str:
    """Build SQL that recursively casts the double fields in ``shape``, which were read as strings."""
    if isinstance(shape, dict):
        return _nullable_struct_sql(
            value,
            {
                name: _cast_doubles_sql(f"{value}.{name}", field_schema)
                for name, field_schema in shape.items()
            },
        )
    if isinstance(shape, list):
        return f"transform({value}, item -> {_cast_doubles_sql('item', shape[0])})"
    return parse_number_sql(value) if shape == "double" else value


def _nullable_struct_sql(source: str, fields: dict[str, str]) -> str:
    """Build SQL for a struct of ``fields`` that is null when ``source`` is null."""
    arguments = ", ".join(f"'{name}', {value}" for name, value in fields.items())
    return f"if({source} IS NULL, NULL, named_struct({arguments}))"
