"""Display formatting and strict JSON validation and parsing."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal places displayed for each channel, in channel order.
DISPLAY_DECIMALS = (2, 4, 4, 4, 1, 1)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def display_name(workspace_id: Column | str) -> Column:
    """Format an ID as a title: 'HVAC-unit-7' becomes 'HVAC Unit 7'."""
    words = F.transform(
        F.split(workspace_id, "-"),
        lambda word: F.concat(
            F.upper(F.substring(word, 1, 1)), F.substr(word, F.lit(2))
        ),
    )
    return F.array_join(words, " ")


def format_fixed_point(value: Column, decimals: int) -> Column:
    """Format a number with exactly `decimals` decimal places. Ties round away from zero, and zero has no sign."""
    return F.format_string(f"%.{decimals}f", F.when(value == 0, 0.0).otherwise(value))


def is_json(text: Column) -> Column:
    """Check that a string is exactly one JSON value with no trailing content.

    Spark's parser stops after the first value. Wrapping the string in brackets forces it to keep parsing, and only
    a single complete value is valid inside both an array and an object.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"value":'), text, F.lit("}")))
    return in_array.isNotNull() & in_object.isNotNull()


def parse_json_as(text: Column, schema: str) -> Column:
    """Parse a JSON string with the given schema. Return null if it is malformed or has trailing content."""
    wrapped = F.concat(F.lit('{"value":['), text, F.lit('],"complete":true}'))
    parsed = F.from_json(
        wrapped,
        f"array<struct<value: array<{schema}>, complete: boolean>>",
        _STRICT_JSON_OPTIONS,
    )
    values = F.transform(
        parsed,
        lambda wrapper: F.when(
            wrapper.complete & (F.size(wrapper.value) == 1), wrapper.value[0]
        ),
    )
    return F.get(values, 0)
