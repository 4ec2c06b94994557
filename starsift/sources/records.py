"""Strict JSON Lines parsing and validation against declared fields.

Spark's JSON reader is too permissive for validating exports: it skips blank lines, ignores
content after the first value on a line, coerces numbers to strings and reads a missing field as
null. This module validates every line, entirely in the JVM.

Fields are first parsed as strings, which is enough for nearly every line. Only ambiguous lines
(quoted vs. unquoted ``17``, null vs. missing) are parsed again, with a marker prepended to every
JSON string.
"""

import operator
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starsift.functions.stars import finite_or_null
from starsift.sources.lines import ORIGIN

MISSING = "missing"
NULL = "null"
INVALID = "invalid"
BLANK = "blank"
MALFORMED = "malformed"
NOT_OBJECT = "not_object"
LINE_FAULT = "line_fault"

# Each line is parsed inside a wrapper object. Its keys are random so that input cannot spoof them.
_VALUES, _END = (f"{prefix}_{uuid.uuid4().hex[:12]}" for prefix in ("values", "end"))
_END_MARKER = f'{{"{_END}":true}}'
_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'
_STRING_MARKER = "s"
_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unparsed",
}


@dataclass(frozen=True)
class ValueType:
    """Validation and conversion rules for a field's value.

    A value is accepted if its text matches the ``evident`` regex, or if its JSON type agrees with
    ``is_string``. ``convert`` then converts the text to a typed value, or null if it is invalid.
    """

    evident: str
    is_string: bool
    convert: Callable[[Column], Column]


# Text that cannot represent any other JSON type must have been a string.
STRING = ValueType(
    evident=r'\A(?![\[{"]|(true|false|[-+.0-9eE]+)\z)',
    is_string=True,
    convert=lambda text: text,
)
DATED_STRING = replace(
    STRING, convert=lambda text: F.when(text.rlike(r"\A[0-9]{4}"), text)
)
# Plain decimal numbers are accepted whether quoted or not.
NUMBER = ValueType(
    evident=r"\A-?[0-9]+([.][0-9]+)?\z",
    is_string=False,
    convert=lambda text: finite_or_null(text.try_cast("double")),
)


@dataclass(frozen=True)
class Field:
    """A top-level JSON field.

    A missing, null or invalid value invalidates the line unless that fault is in ``tolerates``.
    """

    name: str
    value_type: ValueType
    tolerates: tuple[str, ...] = ()

    @property
    def fault(self) -> str:
        """The name of the column that holds this field's validation fault."""
        return f"{self.name}_fault"


def parse_lines(lines_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse ``(line_id, line)`` rows without dropping invalid ones.

    Adds ``line_fault`` (null if the line is exactly one JSON object), plus a typed value column
    and a fault column per field. Undeclared and nested fields are ignored. For duplicate keys,
    the last value is used.
    """
    parsed = F.col("parsed")
    is_not_object = F.isnull("texts")
    is_single_value = _has_two_values(parsed) & F.get(parsed[_VALUES], 1)[_END]
    origin = F.col(ORIGIN) if ORIGIN in lines_df.columns else F.lit(None).cast("string")
    skip_reparse = is_not_object | reduce(
        operator.and_, map(_has_unambiguous_type, fields)
    )
    decoded = F.struct(
        F.when(is_not_object, _classify_line_fault()).alias(LINE_FAULT),
        *(field.name for field in fields),
        *(_field_fault(field).alias(field.fault) for field in fields),
    )
    # The one-element generator stops Catalyst from inlining these expressions into later filters.
    return (
        lines_df.withColumn(
            "parsed", _parse(f"struct<{_struct_fields_ddl(fields)}, {_END}: boolean>")
        )
        .withColumn("texts", F.when(is_single_value, F.get(parsed[_VALUES], 0)))
        .withColumn(
            "reread",
            F.when(skip_reparse, None).otherwise(_reparse_with_markers(fields)),
        )
        .withColumns({field.name: _field_value(field) for field in fields})
        .select("line_id", "line", origin.alias(ORIGIN), F.inline(F.array(decoded)))
    )


def is_valid_record(fields: Sequence[Field], strict: bool = False) -> Column:
    """Return whether a parsed line is a JSON object with no faults in ``fields``.

    If ``strict``, the first invalid line fails the Spark job, reporting its faults and source file.
    """
    is_valid = F.coalesce(LINE_FAULT, *(field.fault for field in fields)).isNull()
    if not strict:
        return is_valid
    faults = F.concat_ws("; in ", describe_faults(fields), ORIGIN)
    message = F.format_string(
        "bad line %s: %s; it starts with: %.120s", "line_id", faults, "line"
    )
    return F.when(is_valid, True).otherwise(F.raise_error(message))


def describe_faults(fields: Sequence[Field]) -> Column:
    """Format a parsed line's faults, e.g. ``malformed`` or ``stars null, text missing``."""
    field_messages = (
        F.concat(F.lit(f"{field.name} "), field.fault) for field in fields
    )
    return F.concat_ws(", ", LINE_FAULT, *field_messages)


def list_faults(lines_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Return ``(line_id, field, fault, origin)`` per fault; ``field`` is empty for line faults."""
    fault_columns = [("", LINE_FAULT), *((field.name, field.fault) for field in fields)]
    fault_structs = [
        F.struct(F.lit(n).alias("field"), F.col(c).alias("fault"))
        for n, c in fault_columns
    ]
    return (
        parse_lines(lines_df, fields)
        .select("line_id", F.inline(F.array(*fault_structs)), ORIGIN)
        .filter(F.col("fault").isNotNull())
    )


def _parse(element_ddl: str) -> Column:
    """Parse the line plus an end marker, which comes second if the line has exactly one value."""
    wrapped = F.concat(F.lit(f'{{"{_VALUES}":['), "line", F.lit(f",{_END_MARKER}]}}"))
    return F.from_json(
        wrapped, f"{_VALUES} array<{element_ddl}>, unparsed string", _STRICT_JSON
    )


def _has_two_values(parsed: Column) -> Column:
    return parsed["unparsed"].isNull() & (F.size(parsed[_VALUES]) == 2)


def _classify_line_fault() -> Column:
    untyped = _parse("string")
    is_single_value = _has_two_values(untyped) & (
        F.get(untyped[_VALUES], 1) == _END_MARKER
    )
    return (
        F.when(~F.col("line").rlike(r"\S"), BLANK)
        .when(is_single_value & ~F.col("line").rlike(r"\A\s*\{"), NOT_OBJECT)
        .otherwise(MALFORMED)
    )


def _reparse_with_markers(fields: Sequence[Field]) -> Column:
    """Return the top-level keys (``names``) and fields with marker-prefixed strings (``marked``)."""
    marked_line = F.regexp_replace("line", _JSON_STRING, f'"{_STRING_MARKER}$1"')
    return F.struct(
        F.json_object_keys("line").alias("names"),
        F.from_json(
            marked_line, f"struct<{_struct_fields_ddl(fields, _STRING_MARKER)}>"
        ).alias("marked"),
    )


def _struct_fields_ddl(fields: Sequence[Field], prefix: str = "") -> str:
    return ", ".join(f"`{prefix}{field.name}`: string" for field in fields)


def _has_unambiguous_type(field: Field) -> Column:
    return F.col("texts")[field.name].rlike(field.value_type.evident)


def _field_value(field: Field) -> Column:
    value_type = field.value_type
    is_string = F.col("reread.marked")[_STRING_MARKER + field.name].startswith(
        _STRING_MARKER
    )
    is_accepted = (
        F.isnull("reread")
        | _has_unambiguous_type(field)
        | (is_string == value_type.is_string)
    )
    return F.when(is_accepted, value_type.convert(F.col("texts")[field.name]))


def _field_fault(field: Field) -> Column:
    fault = (
        F.when(F.col("texts")[field.name].isNotNull(), INVALID)
        .when(F.array_contains("reread.names", field.name), NULL)
        .otherwise(MISSING)
    )
    has_no_value = F.isnull(field.name) & F.isnotnull("texts")
    return F.when(has_no_value & ~fault.isin(*field.tolerates), fault)
