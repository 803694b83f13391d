"""Strict text parsing and formatting expressions. They never trim whitespace or raise on invalid input."""

from collections.abc import Iterable, Mapping

_DECIMAL_NUMBER = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def literal(value: str) -> str:
    """Quote and escape a Python string as a SQL literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def sql_literals(values: Iterable[str]) -> str:
    """Format Python strings as a comma-separated list of SQL literals."""
    return ", ".join(map(literal, values))


def is_one_of(text: str, values: Iterable[str]) -> str:
    return f"({text} IN ({sql_literals(values)}))"


def literal_map(mapping: Mapping[str, str]) -> str:
    return f"map({sql_literals(item for pair in mapping.items() for item in pair)})"


def translated(text: str, mapping: Mapping[str, str]) -> str:
    """Look up the text in ``mapping``, returning null if absent. Keys and values must not contain commas or colons."""
    entries = ",".join(f"{key}:{value}" for key, value in mapping.items())
    return f"try_element_at(str_to_map({literal(entries)}), {text})"


def matches(text: str, pattern: str) -> str:
    """Check whether the entire text matches a regular expression."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"


def dot_to_null(text: str) -> str:
    """Replace the missing-value marker ``.`` with null."""
    return f"IF({text} = '.', NULL, {text})"


def null_to_dot(value: str) -> str:
    """Cast the value to a string, replacing null with ``.``."""
    return f"coalesce(CAST({value} AS STRING), '.')"


def format_comma_list(values: str) -> str:
    """Join an array with commas. Null elements, and a null or empty array, are written as ``.``."""
    return f"IF(size({values}) > 0, array_join(CAST({values} AS ARRAY<STRING>), ',', '.'), '.')"


def nan_to_null(number: str) -> str:
    return f"nanvl({number}, NULL)"


def finite_or_null(number: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF(abs({number}) < DOUBLE('Infinity'), {number}, NULL)"


def parse_double(text: str) -> str:
    """Parse a finite decimal number with an optional exponent; return null for anything else."""
    return f"IF({matches(text, _DECIMAL_NUMBER)}, {finite_or_null(f'try_cast({text} AS DOUBLE)')}, NULL)"


def parse_int(text: str) -> str:
    """Parse one to nine digits as an INT; return null for anything else."""
    return f"IF({matches(text, '[0-9]{1,9}')}, try_cast({text} AS INT), NULL)"


def parse_long(text: str) -> str:
    """Parse one to eighteen digits as a BIGINT; return null for anything else."""
    return f"IF({matches(text, '[0-9]{1,18}')}, try_cast({text} AS BIGINT), NULL)"


def parse_int_list(text: str) -> str:
    """Parse comma-separated integers of one to nine digits; return null if any element is invalid."""
    is_valid = matches(text, "[0-9]{1,9}+(?:,[0-9]{1,9}+)*+")
    return f"IF({is_valid}, try_cast(split({text}, ',') AS ARRAY<INT>), NULL)"


def format_fixed_point(number: str, decimals: int) -> str:
    """Format a number with exactly ``decimals`` decimal places, rounding half up; return null if it is not finite."""
    scale = 10**decimals
    scaled = f"{number} * {scale}D"
    rounded = f"BIGINT(rint({scaled}))"
    # Decimal formatting is slow. Integer arithmetic gives the same result for moderate values not near a rounding tie.
    return f"""CASE
        WHEN {scaled} BETWEEN 0 AND 1e12 AND abs({scaled} - rint({scaled})) < 0.49
            THEN concat({rounded} DIV {scale}, '.', lpad(STRING({rounded} % {scale}), {decimals}, '0'))
        WHEN {finite_or_null(number)} IS NOT NULL THEN format_string('%.{decimals}f', round({number}, {decimals}))
    END"""


def path_segment(path: str, position: int) -> str:
    """Return the ``/``-separated segment at a 1-based position. Negative positions count from the end."""
    return f"split_part({path}, '/', {position})"


def percent_decode(text: str) -> str:
    """Decode percent-encoded text. Plus signs are preserved, and malformed input is returned unchanged."""
    return f"IF(contains({text}, '%'), coalesce(try_url_decode(replace({text}, '+', '%2B')), {text}), {text})"


def encode_file_name(text: str) -> str:
    """Percent-encode text as a single path segment that Spark does not treat as a hidden file."""
    encoded = f"replace(replace(url_encode({text}), '+', '%20'), '*', '%2A')"
    prefix_escaped = (
        f"regexp_replace(regexp_replace({encoded}, '^[.]', '%2E'), '^_', '%5F')"
    )
    return (
        f"IF({matches(text, '[A-Za-z0-9][A-Za-z0-9._-]*')}, {text}, {prefix_escaped})"
    )


def common_prefix_length(first: str, second: str) -> str:
    return _common_affix_length("left", first, second)


def common_suffix_length(first: str, second: str) -> str:
    return _common_affix_length("right", first, second)


def _common_affix_length(side: str, first: str, second: str) -> str:
    """Binary-search the common prefix or suffix length, highest bit first, using O(log n) comparisons."""
    limit = f"least(length({first}), length({second}))"
    candidate = "_shared + shiftleft(1, _bit)"
    return f"""CASE
        WHEN {side}({first}, 1) <> {side}({second}, 1) THEN 0
        WHEN {limit} <= 1 THEN {limit}
        ELSE aggregate(sequence(INT(log2({limit} + 0.5)), 0, -1), 0, (_shared, _bit) ->
            IF({candidate} <= {limit} AND {side}({first}, {candidate}) = {side}({second}, {candidate}), {candidate}, _shared))
    END"""
