"""Extract typed fields from JSON strings without failing on malformed documents."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillmart.frames import ColumnTypes, evaluate_once, to_ddl
from tillmart.functions.values import parse_value

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
_NEXT_NUMBER_MEMBER = rf'\G((?:{_STRING}|[^":]++|:(?!\s*{_NUMBER}))*+:\s*)({_NUMBER})'
_NEXT_STRING_VALUE = rf'\G((?:{_STRING}\s*+:|[^"]++)*+)"((?:[^"\\]++|\\.)*+")'

# Randomly generated so that input documents cannot spoof it.
_END_SENTINEL = uuid4().hex


def _parse_with_sentinel(text: Column, fields: list[str]) -> Column:
    """Parse ``[text, {"_end": sentinel}]``, reading the given fields as strings.

    Spark ignores anything after the first JSON value. The text is a single value with no trailing content only
    if the sentinel is parsed as the second element.
    """
    schema = f"array<struct<{to_ddl(dict.fromkeys([*fields, '_end'], 'string'))}>>"
    return F.from_json(
        F.concat(F.lit("["), text, F.lit(f',{{"_end":"{_END_SENTINEL}"}}]')),
        schema,
        _STRICT_JSON_OPTIONS,
    )


def _may_be_inexact(expr: str) -> str:
    """Return a SQL predicate that checks whether a field read as a string may have been an object, array or float.

    Spark returns objects and arrays as JSON text and round-trips floats through a double. The comparison with
    ``':'`` catches strings that start with a digit or a minus sign, since both sort before the colon.
    """
    return (
        f"{expr} LIKE '{{%' OR {expr} LIKE '[%' OR {expr} < ':' AND {expr} LIKE '%.%'"
    )


def _tag_scalar_values(text: Column) -> Column:
    """Quote the numeric fields in valid JSON, then prefix the content of every string value with an apostrophe.

    When read as strings, numbers then keep their exact digits and strings cannot be mistaken for objects or arrays.
    """
    return F.regexp_replace(
        F.regexp_replace(text, _NEXT_NUMBER_MEMBER, '$1"$2"'),
        _NEXT_STRING_VALUE,
        "$1\"'$2",
    )


def _decode_scalar(value: Column) -> Column:
    return F.when(value.startswith("'"), F.substr(value, F.lit(2))).when(
        value.isin("true", "false"), value
    )


def is_json(text: Column) -> Column:
    """Check whether the text is exactly one valid JSON value."""
    values = F.from_json(
        F.concat(F.lit("["), text, F.lit(f',"{_END_SENTINEL}"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.get(values, 1).eqNullSafe(_END_SENTINEL)


def with_json_fields(df: DataFrame, json_col: str, fields: ColumnTypes) -> DataFrame:
    """Add a typed column for each requested top-level field of ``json_col``, plus an ``is_object`` flag.

    Numbers and booleans may be quoted or unquoted, and string fields accept any scalar. A field is null if it is
    missing or malformed, or if the document is not a JSON object. For duplicate keys, the last value is used.
    Declare a field as ``nested`` to preserve its content for :func:`member` and :func:`elements`.
    """
    names = list(fields)
    string_schema = to_ddl(dict.fromkeys(fields, "string"))
    nested = [name for name in names if fields[name] == "nested"]
    needs_reparse = (
        "true"
        if nested
        else " OR ".join(_may_be_inexact(f"_document.`{name}`") for name in names)
    )

    def decode_fields(parsed: Column) -> Column:
        return F.struct(
            *(
                (
                    parsed[name] if name in nested else _decode_scalar(parsed[name])
                ).alias(name)
                for name in names
            )
        )

    reparsed = F.transform(
        F.array(F.from_json(_tag_scalar_values(F.col(json_col)), string_schema)),
        decode_fields,
    )
    document = F.when(F.col("_in_doubt"), reparsed).otherwise(
        F.array(F.col("_document").dropFields("_end"))
    )
    valid_document = F.expr(
        f"if(get(_parsed, 1)._end = '{_END_SENTINEL}', _parsed[0], NULL)"
    )
    typed_cols = {
        name: parse_value(F.col(name), data_type)
        for name, data_type in fields.items()
        if data_type not in ("string", "nested")
    }
    return (
        df.withColumn(
            "_parsed", evaluate_once(_parse_with_sentinel(F.col(json_col), names))
        )
        .withColumn("_document", evaluate_once(valid_document))
        .withColumn("_in_doubt", F.expr(f"_document IS NOT NULL AND ({needs_reparse})"))
        .select(
            *df.columns,
            F.inline(document),
            F.col("_document").isNotNull().alias("is_object"),
        )
        .withColumns(typed_cols)
    )


def _get_nested_field(value: Column, name: str) -> Column:
    return F.when(value.startswith("{"), F.from_json(value, f"`{name}` string")[name])


def member(column: str, name: str, data_type: str = "string") -> Column:
    """Extract a scalar field from a nested JSON object, using the typing rules of :func:`with_json_fields`."""
    return F.transform(
        F.array(_get_nested_field(F.col(column), name)),
        lambda value: parse_value(_decode_scalar(value), data_type),
    )[0]


def elements(column: str, name: str | None = None) -> Column:
    """Parse a nested JSON array from the column, or from its field ``name``. Return null for non-arrays."""
    value = _get_nested_field(F.col(column), name) if name else F.col(column)
    return F.when(value.startswith("["), F.from_json(value, "array<string>"))
