"""Count field occurrences in JSON lines with an unknown schema.

Spark parses each line and infers its schema, such as ``OBJECT<a: ARRAY<STRING>>``. Millions of
lines share a few schemas, so fields are extracted from the distinct schemas only. Inference does
not cover mixed-type arrays, duplicate keys, very deep nesting or invalid JSON. Only those lines
fall back to a Python parser.
"""

import json
import re
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    inline,
    lit,
    make_valid_utf8,
    schema_of_variant,
    try_parse_json,
    try_variant_get,
    when,
)

FIELDS_SCHEMA = "array<struct<field_path:string,value_kind:string>>"
# Matches schemas with mixed types or a field name that needs quoting.
AMBIGUOUS_SCHEMA_PATTERN = "VARIANT|`"

# Scans a schema string's fields and closing brackets, keeping a stack of parent paths.
SCHEMA_FIELDS_EXPR = rf"""aggregate(
    transform(
        regexp_extract_all(shape, r'(\w+: )?[A-Z]+<?|>', 0),
        token -> named_struct(
            'name', regexp_extract(token, r'(\w+): ', 1), 'type', substring_index(token, ' ', -1))),
    named_struct('open', cast(array('') AS array<string>), 'found', cast(array() AS {FIELDS_SCHEMA})),
    (walk, token) -> named_struct(
        'open', CASE WHEN token.type = '>' THEN slice(walk.open, 2, size(walk.open))
            WHEN token.type LIKE '%<' THEN array_prepend(
                walk.open, walk.open[0] || if(token.name = '', '', token.name || '.'))
            ELSE walk.open END,
        'found', if(token.name = '' OR token.type = 'VOID', walk.found, array_append(
            walk.found, named_struct(
                'field_path', walk.open[0] || token.name,
                'value_kind', CASE token.type WHEN 'OBJECT<' THEN 'object'
                    WHEN 'ARRAY<' THEN 'array' WHEN 'STRING' THEN 'string'
                    WHEN 'BOOLEAN' THEN 'boolean' ELSE 'number' END)))),
    walk -> array_distinct(walk.found))"""

_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_SPACE = r"[ \t\r\n]*+"
# Matches a closing bracket, or the start of a value with any preceding comma and field name.
JSON_TOKEN_PATTERN = re.compile(
    rf"""{_SPACE}(?:(?P<close>[\]}}])|(?P<comma>,{_SPACE})?(?:(?P<name>{_STRING}){_SPACE}:{_SPACE})?
    (?:(?P<string>{_STRING})|(?P<number>-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)
    |(?P<boolean>true|false)|(?P<null>null)|(?P<object>\{{)|(?P<array>\[))){_SPACE}""",
    re.VERBOSE,
)


def count_fields(lines: DataFrame) -> DataFrame:
    """Count the JSON objects in ``body`` per field path and value type, with their first file."""
    sentinel = uuid.uuid4().hex
    body = make_valid_utf8("body")
    # The parser ignores trailing content, so wrap the line in an array with a sentinel and check
    # that the sentinel is parsed as the second element.
    wrapped_json = try_parse_json(concat(lit("["), body, lit(f',"{sentinel}"]')))
    is_fully_parsed = try_variant_get("listed", "$[1]", "string") == sentinel
    schema_expr = when(
        is_fully_parsed, schema_of_variant(try_variant_get("listed", "$[0]", "variant"))
    )
    # explode() stops the optimizer from inlining the expression and reparsing the line at each use.
    parsed = lines.withColumn("listed", explode(array(wrapped_json)))
    parsed = parsed.withColumn("outline", explode(array(schema_expr)))
    schema_col = col("outline")
    is_unambiguous = schema_col.startswith("OBJECT") & ~schema_col.rlike(
        AMBIGUOUS_SCHEMA_PATTERN
    )
    schema_counts = parsed.groupBy(
        when(is_unambiguous, schema_col).alias("shape"),
        _extract_json_fields(when(~is_unambiguous.eqNullSafe(True), body)).alias(
            "walked"
        ),
    ).agg(count("*").alias("lines"), F.min("file_name").alias("file_name"))
    fields = coalesce(expr(SCHEMA_FIELDS_EXPR), "walked")
    return (
        schema_counts.withColumn("fields", fields)
        .select("lines", "file_name", inline("fields"))
        .groupBy("field_path", "value_kind")
        .agg(F.sum("lines").alias("line_count"), F.min("file_name").alias("first_file"))
    )


def _extract_json_fields(text: Column) -> Column:
    """Extract the distinct fields of a valid JSON object of any depth. Other input yields none."""

    # Nested so that they are pickled by value and executors do not need this package installed.
    def parse_fields(body: str) -> set[tuple[str, str]]:
        fields, stack, pos, is_first = set(), [], 0, True
        while token := JSON_TOKEN_PATTERN.match(body, pos):
            pos, token_type = token.end(), token.lastgroup
            closing_bracket, prefix = stack[-1] if stack else ("", "")
            if token_type == "close":
                if token["close"] != closing_bracket:
                    break
                stack.pop()
                if not stack:
                    return fields if pos == len(body) else set()
            else:
                is_valid = bool(token["comma"]) != is_first and bool(token["name"]) == (
                    closing_bracket == "}"
                )
                if not is_valid or not (closing_bracket or token_type == "object"):
                    break
                if token["name"] and token_type != "null":
                    prefix += (
                        json.loads(token["name"]).encode(errors="replace").decode()
                    )
                    fields.add((prefix, token_type))
                    prefix += "."
                if token_type in ("object", "array"):
                    stack.append(("}" if token_type == "object" else "]", prefix))
            is_first = token_type in ("object", "array")
        return set()

    def parse_batch(bodies: pa.Array) -> pa.Array:
        field_type = pa.struct({"field_path": pa.string(), "value_kind": pa.string()})
        fields = [
            sorted(parse_fields(body)) if body else None for body in bodies.to_pylist()
        ]
        return pa.array(fields, pa.list_(field_type))

    return arrow_udf(parse_batch, FIELDS_SCHEMA)(text)
