"""Strict JSON parsing for string columns."""

from swapbars.functions import let

_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'bad')"


def parse_json_strict(text: str, sql_type: str) -> str:
    """Parse a string as ``sql_type``, returning null unless it is exactly one JSON value matching that schema.

    Plain ``from_json`` returns partial results for truncated input and ignores anything after the first value.
    Wrapping the input in an object that must be parsed to the end prevents both. The input could still inject
    extra members into that wrapper, so it must also parse as the sole element of an array, where members are invalid.
    """
    wrapped = f"""concat('{{"value":', {text}, ',"whole":true}}')"""
    parsed = f"from_json({wrapped}, 'value {sql_type}, whole BOOLEAN, bad STRING', {_STRICT_JSON_OPTIONS})"
    is_single_value = f"json_array_length(concat('[', {text}, ']')) = 1"
    return let(
        "parsed",
        parsed,
        f"if(parsed.whole AND parsed.bad IS NULL AND {is_single_value}, parsed.value, NULL)",
    )
