"""Decode requests that were logged as JSON text.

Lines are parsed as variants, which preserve each value's JSON type. Parsing directly against a
schema would silently accept a number where a string is expected.
"""

from pyspark.sql import DataFrame

from commitloom.runtime import setting
from commitloom.sources.scratch import materialize

# The known fields of a request and their types. Other fields are ignored.
FIELDS = {
    "uid": "BIGINT",
    "requestUid": "STRING",
    "responseHost": "STRING",
    "responsePort": "INT",
    "transactionId": "STRING",
    "type": "STRING",
    "readPayload": "STRUCT<key: ARRAY<STRING>>",
    "writePayload": "STRUCT<keyValue: ARRAY<STRUCT<key: STRING, value: DOUBLE>>>",
}

# A write payload whose schema matches this pattern can skip per-entry validation.
_STANDARD_WRITES_PATTERN = (
    "^OBJECT<keyValue: ARRAY<OBJECT<key: STRING, value: (DOUBLE|DECIMAL[(0-9,)]+)>>>"
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each ``raw_line`` into request columns, and set ``reason`` if it is invalid.

    Missing strings default to empty and missing numbers to 0. A missing payload stays null. For
    duplicate JSON keys, the last value wins. The result is materialized because the parser only
    accepts duplicate keys while a session config is set.
    """
    with setting(lines.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        return materialize(_parse_json_lines(lines))


def _parse_json_lines(lines: DataFrame) -> DataFrame:
    # The parser ignores anything after the first value. Wrapping the line in an array, followed by
    # a sentinel that the line cannot contain, detects whether it was exactly one value.
    wrapped_json = "try_parse_json(concat('[', raw_line, ',', xxhash64(raw_line), ']'))"
    is_single_value = "try_variant_get(listed, '$[1]', 'BIGINT') = xxhash64(raw_line)"
    variant_fields = ", ".join(f"{name}: VARIANT" for name in FIELDS)
    typed_fields = ", ".join(
        f"{name}: {data_type}" for name, data_type in FIELDS.items()
    )
    parsed_df = lines.selectExpr("*", f"{wrapped_json} AS listed").selectExpr(
        "*",
        f"try_variant_get(listed, '$[0]', 'STRUCT<{variant_fields}>') AS given",
        f"try_variant_get(listed, '$[0]', 'STRUCT<{typed_fields}>') AS typed",
    )
    type_error_cases = " ".join(
        f"WHEN NOT ({_field_type_check_sql(name)}) THEN 'WRONG_TYPE: {name}'"
        for name in FIELDS
    )
    return parsed_df.selectExpr(
        *lines.columns,
        f"""CASE
            WHEN coalesce(btrim(raw_line, ' \t\r\n'), '') = '' THEN 'EMPTY'
            WHEN ({is_single_value}) IS NOT TRUE THEN 'MALFORMED_JSON'
            WHEN given IS NULL THEN 'NOT_AN_OBJECT'
            {type_error_cases}
        END AS reason""",
        "coalesce(typed.uid, 0) AS uid",
        "coalesce(typed.requestUid, '') AS request_uid",
        "coalesce(typed.responseHost, '') AS response_host",
        "coalesce(typed.responsePort, 0) AS response_port",
        "coalesce(typed.transactionId, '') AS transaction_id",
        "if(typed.type IN ('READ', 'COMMIT'), typed.type, 'UNKNOWN') AS request_type",
        """if(typed.readPayload IS NULL, NULL, transform(
            coalesce(typed.readPayload.key, array()), key -> coalesce(key, '')
        )) AS read_keys""",
        """if(typed.writePayload IS NULL, NULL, transform(
            coalesce(typed.writePayload.keyValue, array()),
            e -> struct(coalesce(e.key, '') AS account_key, coalesce(e.value, 0) AS amount)
        )) AS writes""",
    )


def _field_type_check_sql(name: str) -> str:
    """Build a predicate that is false if a field has the wrong type, and true or null otherwise."""
    value = f"given.{name}"
    json_type = f"schema_of_variant({value})"
    is_castable = f"typed.{name} IS NOT NULL"
    match name:
        case "uid":
            is_quoted_integer = f"""to_json({value}) RLIKE '^"-?[0-9]+"$'"""
            return f"if({is_castable}, {json_type} = 'BIGINT' OR {is_quoted_integer}, {json_type} = 'VOID')"
        case "responsePort":
            return f"{json_type} = if({is_castable}, 'BIGINT', 'VOID')"
        case "readPayload":
            return f"{_json_type_check_sql(value, '$', 'OBJECT')} AND {_json_type_check_sql(value, '$.key', 'ARRAY<(STRING|VOID)>')}"
        case "writePayload":
            return f"""{json_type} RLIKE '{_STANDARD_WRITES_PATTERN}'
                OR {_json_type_check_sql(value, "$", "OBJECT")} AND {_json_type_check_sql(value, "$.keyValue", "ARRAY")}
                AND forall(try_variant_get({value}, '$.keyValue', 'ARRAY<VARIANT>'), entry ->
                    {_json_type_check_sql("entry", "$", "OBJECT")} AND {_json_type_check_sql("entry", "$.key", "STRING")}
                    AND {_json_type_check_sql("entry", "$.value", "BIGINT|DECIMAL|DOUBLE")})"""
        case _:
            return f"{json_type} IN ('STRING', 'VOID')"


def _json_type_check_sql(value: str, path: str, type_pattern: str) -> str:
    """Build a predicate: the value at ``path`` is JSON null or its type starts with the pattern."""
    return f"schema_of_variant(try_variant_get({value}, '{path}')) RLIKE '^(VOID|{type_pattern})'"
