"""Strict parsing of untrusted JSON.

`from_json` accepts trailing content after an object and coerces any value to a string. The jobs
need stricter rules, so they parse to Spark's variant type and extract the schema's fields from it:

* input is valid only if it is exactly one well-formed JSON object;
* an integer in a string field is cast to a string;
* null or any other type mismatch yields null without affecting the other fields.

Strings and numbers have no length limit. As the JSON spec permits, input nested more than 1,000
levels deep is rejected, since parsing it could overflow the stack.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    substr,
    substring,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    StringType,
    StructType,
)

from tuneloom.functions.evaluation import evaluate_once
from tuneloom.session import apply_defaults

# Variant integer types. Values that overflow 64 bits are stored as decimals with precision >= 19.
_INTEGER_TYPE_PATTERN = "^(BIGINT|DECIMAL.(19|[23][0-9]),0.)$"
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_PARSER_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', "
    "'maxStringLen', '2147483647', 'maxNumLen', '2147483647')"
)
# Spark limits a parsed variant to 128 MB. Input below this size cannot exceed that limit.
_MAX_SAFE_JSON_BYTES = 16 << 20


def with_json_object(df: DataFrame, text: Column, output_col: str) -> DataFrame:
    """Parse `text` into the variant column `output_col`, or null if not a valid JSON object."""
    apply_defaults(df.sparkSession)
    parsed = evaluate_once(expr(json_object_sql("_json")))
    return (
        df.withColumn("_json", evaluate_once(text))
        .withColumn(output_col, parsed)
        .drop("_json")
    )


def json_object_sql(column: str) -> str:
    """Return SQL that parses a string column as a JSON object, or yields null if it is invalid.

    The expression raises an error for a valid object that exceeds Spark's variant size limit.
    """
    # The parser ignores trailing content. To detect it, wrap the input in an array followed by its
    # own hash as a sentinel: the input is a single value only if the second element is that hash.
    sentinel = f"xxhash64({column})"
    wrapped = f"concat('[', {column}, ',', {sentinel}, ']')"
    return f"""transform(
        array(from_json({wrapped}, 'array<variant>', {_PARSER_OPTIONS})),
        parts -> CASE
            WHEN NOT startswith(btrim({column}, ' \\t\\r\\n'), '{{') THEN NULL
            WHEN try_cast(get(parts, 1) AS bigint) = {sentinel} THEN parts[0]
            WHEN octet_length({column}) > {_MAX_SAFE_JSON_BYTES} AND json_array_length({wrapped}) = 2
            THEN raise_error('A JSON document is too large to parse whole; split its file.')
        END)[0]"""


def json_fields(variant: str, schema: str) -> list[Column]:
    """Extract the fields in the DDL string `schema` from the column named by `variant`."""
    return [
        expr(
            f"{_typed_field_sql(variant, f'$.{field.name}', field.dataType)} AS `{field.name}`"
        )
        for field in StructType.fromDDL(schema)
    ]


def json_elements(variant: Column | str, path: str) -> Column:
    """Return the value at `path` as an array of variants, or null if it is not an array."""
    return try_variant_get(variant, path, "array<variant>")


def json_members(variant: Column | str) -> Column:
    """Return an object's fields as a map of variants, or null if the value is not an object."""
    return try_variant_get(variant, "$", "map<string, variant>")


def set_json_members(
    text: Column, parsed: Column, members: Mapping[str, Column]
) -> Column:
    """Add or overwrite top-level members of the valid JSON object `text`, returning one line.

    The string is spliced rather than reserialized, so other values keep their exact representation.
    """
    # Line breaks only occur between tokens. Once they are removed, a newline is a safe delimiter.
    single_line = btrim(regexp_replace(text, "[\r\n]", " "), lit(" \t"))
    body = btrim(substring(single_line, lit(2), length(single_line) - 2), lit(" \t"))

    def delimit_members(acc: Column, token: Column) -> Column:
        depth = (
            acc["depth"]
            + token.isin("{", "[").cast("int")
            - token.isin("}", "]").cast("int")
        )
        output_token = when((token == ",") & (depth == 0), "\n").otherwise(token)
        return struct(
            depth.alias("depth"), concat(acc["text"], output_token).alias("text")
        )

    def should_keep(member: Column) -> Column:
        name = try_parse_json(regexp_extract(member, _JSON_STRING_PATTERN, 0)).cast(
            "string"
        )
        return ~name.isin(*members)

    tokens = regexp_extract_all(
        body, lit(rf'{_JSON_STRING_PATTERN}|[^"{{}}\[\],]++|.'), 0
    )
    delimited = aggregate(
        tokens, expr("struct(0 AS depth, '' AS text)"), delimit_members
    )["text"]
    conflict = coalesce(
        *(try_variant_get(parsed, f"$.{name}", "variant") for name in members)
    )
    filtered = F.filter(split(delimited, "\n"), should_keep)
    retained = array_remove(
        when(conflict.isNull(), array(body)).otherwise(filtered), ""
    )
    updates_json = to_json(
        struct(*(value.alias(name) for name, value in members.items()))
    )
    return concat(lit("{"), concat_ws(",", retained, substr(updates_json, lit(2))))


def _typed_field_sql(variant: str, path: str, data_type: DataType) -> str:
    def get_as(sql_type: str) -> str:
        return f"try_variant_get({variant}, '{path}', '{sql_type}')"

    actual_type = f"schema_of_variant({get_as('variant')})"
    match data_type:
        case StringType():
            # Only JSON strings can be cast to binary, so the common case skips the type check.
            digits = f"if({actual_type} RLIKE '{_INTEGER_TYPE_PATTERN}', {get_as('string')}, NULL)"
            return f"coalesce(cast({get_as('binary')} AS string), {digits})"
        case IntegralType():
            return f"if({actual_type} = 'BIGINT', {get_as(data_type.simpleString())}, NULL)"
        case BooleanType():
            return f"if({actual_type} = 'BOOLEAN', {get_as('boolean')}, NULL)"
        case ArrayType():
            element_sql = _typed_field_sql("element", "$", data_type.elementType)
            return f"transform({get_as('array<variant>')}, element -> {element_sql})"
        case StructType():
            field_exprs = (
                f"'{field.name}', {_typed_field_sql(variant, f'{path}.{field.name}', field.dataType)}"
                for field in data_type
            )
            return f"named_struct({', '.join(field_exprs)})"
    raise TypeError(
        f"JSON fields of type {data_type.simpleString()} are not supported."
    )
