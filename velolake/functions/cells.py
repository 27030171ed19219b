"""Spark SQL expressions that parse raw CSV cells into typed values.

Every cast is guarded by a regex, because Spark's casts accept values that are invalid in the source
data (`12d`, `0x10`, `2025-1-2`). Unparseable text becomes null and never raises.

Each parser has a fast path for the most common format and falls back to `apply_if_present`.
"""

from collections.abc import Iterable

# Cell values treated as null (case-sensitive).
NULL_MARKERS = ("", "NULL", "null", "\\N", "N/A", "na")

# Lowercase aliases of the two user types.
USER_TYPES = {
    "Subscriber": ("member", "subscriber", "annual member"),
    "Customer": ("casual", "customer", "one day", "day pass"),
}

# The characters with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def _number_pattern(digits: str) -> str:
    return rf"[+-]?(?:{digits}(?:\.(?:{digits})?)?|\.{digits})(?:[eE][+-]?{digits})?"


NUMBER_PATTERN = _number_pattern(r"\d++")
GROUPED_NUMBER_PATTERN = _number_pattern(r"\d++(?:_\d++)*+")
INFINITY_PATTERN = r"(?i:[+-]?inf(?:inity)?)"
NAN_PATTERN = r"(?i:[+-]?nan)"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_PATTERN = rf"({_DATE_PATTERN}(?:[ T]\d\d(?::\d\d(?::\d\d)?)?)?)(?:[.,]\d+)?(?:Z|[+-]\d\d(?::?\d\d)?)?"


def _to_sql_literals(values: Iterable[str]) -> str:
    return ", ".join(f"r'{value}'" for value in values)


def matches(text: str, *patterns: str) -> str:
    """Check whether the text fully matches any of the patterns."""
    return rf"{text} RLIKE r'^(?:{'|'.join(patterns)})\z'"


def strip_whitespace(cell: str) -> str:
    """Trim leading and trailing whitespace."""
    return f"btrim({cell}, '{WHITE_SPACE}')"


def apply_if_present(cell: str, expr: str) -> str:
    """Evaluate `expr` with `text` bound to the trimmed cell, or return null for a missing value.

    Spark calls a lambda instead of inlining it. Inlining the expressions of all columns generates
    a method too large for the JVM to compile, which makes cleaning three times slower.
    """
    guarded_expr = f"IF(text IN ({_to_sql_literals(NULL_MARKERS)}), NULL, {expr})"
    transformed = (
        f"transform(array({strip_whitespace(cell)}), text -> {guarded_expr})[0]"
    )
    return f"IF({cell} <> '', {transformed}, NULL)"


def plain_text(cell: str) -> str:
    """Return the trimmed text. Already trimmed cells longer than any null marker pass through."""
    last_byte = f"substring(CAST({cell} AS BINARY), -1)"
    is_trimmed = f"{cell} >= '!' AND {cell} < '~' AND {last_byte} > X'20' AND {last_byte} < X'7F'"
    exceeds_marker_length = f"octet_length({cell}) > {max(map(len, NULL_MARKERS))}"
    return f"IF({exceeds_marker_length} AND {is_trimmed}, {cell}, {apply_if_present(cell, 'text')})"


def plain_integer(cell: str) -> str:
    """Parse digits with an optional sign as a bigint."""
    use_fast_path = matches(cell, r"\d{1,18}+")
    is_integer = matches("text", r"[+-]?\d++")
    fallback = f"IF({is_integer}, try_cast(text AS BIGINT), NULL)"
    return f"IF({use_fast_path}, CAST({cell} AS BIGINT), {apply_if_present(cell, fallback)})"


def decimal_number(cell: str, pattern: str = NUMBER_PATTERN) -> str:
    """Parse a number with an optional sign, fraction and exponent as a finite double."""
    use_fast_path = matches(cell, r"-?\d{1,18}+\.\d*+")
    value = "CAST(replace(text, '_') AS DOUBLE)"
    finite_value = f"IF(abs({value}) < double('infinity'), {value}, NULL)"
    fallback = f"IF({matches('text', pattern)}, {finite_value}, NULL)"
    return f"IF({use_fast_path}, CAST({cell} AS DOUBLE), {apply_if_present(cell, fallback)})"


def truncated_number(cell: str) -> str:
    """Parse a bigint, truncating toward zero: `512.03`, `5_12` and `5.12e2` all become 512."""
    use_fast_path = matches(cell, r"\d{1,18}+(?:\.\d*+)?")
    integer_part = f"CAST(substring_index({cell}, '.', 1) AS BIGINT)"
    # Any numeric type would round, so truncate the digit string at the shifted decimal point.
    # The double is only used to guard against extreme exponents.
    number = "replace(text, '_')"
    magnitude = f"abs(CAST({number} AS DOUBLE))"
    mantissa = rf"regexp_extract({number}, r'[\d.]+', 0)"
    exponent = f"coalesce(try_cast(regexp_extract({number}, '[eE](.+)') AS INT), 0)"
    decimal_position = f"length(substring_index({mantissa}, '.', 1)) + {exponent}"
    digits = f"rpad(replace({mantissa}, '.'), {decimal_position}, '0')"
    exact_value = (
        f"try_cast(IF(startswith(text, '-'), '-0', '0') || {digits} AS BIGINT)"
    )
    truncated = f"CASE WHEN {magnitude} < 1 THEN 0L WHEN {magnitude} < 1e19 THEN {exact_value} END"
    fallback = f"IF({matches('text', GROUPED_NUMBER_PATTERN)}, {truncated}, NULL)"
    return f"IF({use_fast_path}, {integer_part}, {apply_if_present(cell, fallback)})"


def truncated_int(cell: str) -> str:
    """Apply `truncated_number` and cast the result to a 32-bit int."""
    return f"try_cast({truncated_number(cell)} AS INT)"


def wall_clock_time(cell: str) -> str:
    """Parse an ISO date with an optional time, ignoring fractional seconds and any zone offset."""
    use_fast_path = matches(cell, rf"{_DATE_PATTERN}[ T]\d\d:\d\d:\d\d(?:\.\d++)?Z?")
    truncated = f"try_cast(substring({cell}, 1, 19) AS TIMESTAMP_NTZ)"
    timestamp = (
        f"try_cast(regexp_extract(text, r'^{_TIMESTAMP_PATTERN}', 1) AS TIMESTAMP_NTZ)"
    )
    fallback = f"IF({matches('text', _TIMESTAMP_PATTERN)}, {timestamp}, NULL)"
    return f"IF({use_fast_path}, {truncated}, {apply_if_present(cell, fallback)})"


def user_type(cell: str) -> str:
    """Map known aliases to `Subscriber` or `Customer`, and title-case any other value."""

    def build_when_clauses(expr: str) -> str:
        return " ".join(
            f"WHEN {expr} IN ({_to_sql_literals([name, *aliases])}) THEN '{name}'"
            for name, aliases in USER_TYPES.items()
        )

    # initcap only splits words on spaces, so temporarily prefix each run of letters with one.
    spaced = r"regexp_replace(text, r'\p{L}+', ' $0')"
    title_cased = rf"regexp_replace(initcap({spaced}), r' (?=\p{{L}})', '')"
    fallback = f"CASE {build_when_clauses('lower(text)')} ELSE {title_cased} END"
    return (
        f"CASE {build_when_clauses(cell)} ELSE {apply_if_present(cell, fallback)} END"
    )
