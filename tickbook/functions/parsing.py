"""SQL expressions that parse JSON lines, CSV lines and their values. Malformed input yields null, never an error.

Regular expressions are several times more expensive than the other operations, so the common cases avoid them.
"""

import secrets

from tickbook.schemas import Fields

# Matches a number with a fraction or an exponent, skipping over string literals and plain integers.
_JSON_FRACTION = (
    r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++|-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)(?=\s*[,}\]])"
)
_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
# The sentinel is random so that it does not collide with input data.
_END_OF_LINE = secrets.token_hex(8)
_CSV_CELL = r'\G(?:"((?:[^"]++|"")*+)"|((?!")[^,]*+)),'
_INTEGER_PATTERN = r"^-?\d++(?=(?:\.0)?\z)"
_FLOAT_PATTERN = r"^-?\d++(?:\.\d++)?(?:[eE][-+]?\d++)?\z"


def parse_json_objects(line: str, object_type: str) -> str:
    """Parse a line into an array of JSON objects, ending with a sentinel if the whole line was parsed.

    Spark would convert ``70400000000000001.0`` and ``1e3`` via a double, so such numbers are quoted first. It would
    also ignore any content after the first object, so the line is wrapped in an array.
    """
    quoted = f"""if({line} RLIKE '[0-9][.eE]', regexp_replace({line}, r'{_JSON_FRACTION}', '$1"$2"'), {line})"""
    with_sentinel = f"""concat('[', {quoted}, ',{{"event_name":"{_END_OF_LINE}"}}]')"""
    return f"from_json({with_sentinel}, 'array<{object_type}>', {_STRICT_JSON})"


def extract_single_object(objects: str, is_map: bool) -> str:
    """Extract the object parsed by :func:`parse_json_objects`, or null unless there is exactly one.

    Duplicate keys keep their last value.
    """
    obj = f"{objects}[0]"
    keys = f"map_keys({objects}[0])"
    if is_map:
        is_last = f"NOT array_contains(slice({keys}, at + 2, size({obj})), entry.key)"
        deduplicated = (
            f"map_from_entries(filter(map_entries({obj}), (entry, at) -> {is_last}))"
        )
        obj = f"if(size(array_distinct({keys})) < size({obj}), {deduplicated}, {obj})"
    return f"if(size({objects}) = 2 AND {objects}[1]['event_name'] = '{_END_OF_LINE}', {obj}, NULL)"


def parse_csv_line(line: str) -> str:
    """Split a CSV line into unquoted cells, returning null if a quoted cell is unterminated.

    A line never contains a newline, so newlines can safely replace the delimiting commas.
    """
    delimited = rf"""replace(regexp_replace(concat({line}, ','), r'{_CSV_CELL}', '$1$2\n'), '""', '"')"""
    return rf"""if(contains({line}, '"'),
                   split(regexp_substr({delimited}, r'(?s)^.*(?=\n\z)'), '\n'),
                   split({line}, ','))"""


def try_cast_value(text: str, data_type: str) -> str:
    """Cast text to ``data_type``, returning null if it is invalid or out of range.

    Integers may end in ``.0``. Integers with an exponent have already lost precision and are rejected.
    """
    if data_type == "string":
        return text
    if data_type == "boolean":
        return f"CASE lower({text}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    if data_type == "double":
        return f"try_cast(regexp_substr({text}, r'{_FLOAT_PATTERN}') AS double)"
    if data_type.startswith("decimal"):
        return f"try_cast(regexp_substr({text}, r'{_INTEGER_PATTERN}') AS {data_type})"
    # try_cast is strict except for a plus sign and surrounding whitespace, all of which sort before '-'.
    digits = f"if(endswith({text}, '.0'), left({text}, length({text}) - 2), {text})"
    return f"if({text} >= '-' AND right({digits}, 1) >= '-', try_cast({digits} AS {data_type}), NULL)"


def cast_fields(schema: Fields, from_csv: bool = False) -> list[str]:
    """Build one typed column expression per schema field from the string map column ``fields``.

    In CSV exports, an empty cell is null, and a missing numeric or boolean column means it was all 0 or false.
    """

    def cast_field(name: str, data_type: str) -> str:
        text = f"fields['{name}']"
        if from_csv and data_type == "string":
            text = f"nullif({text}, '')"
        elif from_csv:
            text = f"coalesce({text}, '{'false' if data_type == 'boolean' else 0}')"
        return try_cast_value(text, data_type)

    return [
        f"{cast_field(name, data_type)} AS `{name}`"
        for name, data_type in schema.items()
    ]


def is_zero_literal(text: str) -> str:
    """Check whether the text is ``0``, ``0.0`` or ``false``."""
    return f"{text} IN ('0', '0.0', 'false')"
