"""PII formats: how to match each one, parse it into mixed-radix digits, and format a replacement."""

import string
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    array_append,
    array_join,
    array_max,
    call_function,
    coalesce,
    concat,
    concat_ws,
    conv,
    date_add,
    datediff,
    day,
    format_string,
    left,
    length,
    lit,
    month,
    pmod,
    position,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    split,
    substr,
    transform,
    try_to_date,
    when,
    year,
    zip_with,
)

from velolake.llm.feistel import let, place


class PiiFormat(NamedTuple):
    """A text format for one `kind` of PII. Equal values of a kind share a pseudonym across formats.

    `read` parses a match of `pattern` into (digit, radix) pairs, or null if it is invalid. `write`
    takes the match and the replacement digits, and returns a valid value in the same format.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]


def interleave(segments: Column, replacements: Column) -> Column:
    """Concatenate segments and replacements alternately, starting with the first segment."""
    return array_join(
        zip_with(segments, replacements, lambda a, b: concat_ws("", a, b)), ""
    )


def _extract_matches(value: Column, pattern: str) -> Column:
    return regexp_extract_all(value, lit(pattern), 0)


def _extract_integers(value: Column, pattern: str = r"\d") -> Column:
    return _extract_matches(value, pattern).cast("array<int>")


def _replace_digits(value: Column, digits: Column) -> Column:
    return interleave(split(value, r"\d"), digits)


def _decimal_places(digits: Column) -> Column:
    return transform(digits, lambda digit: place(digit, 10))


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index_from_right: Column) -> Column:
        doubled = when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        return when(index_from_right % 2 == 1, doubled).otherwise(digit)

    return aggregate(
        transform(reverse(digits), weight_digit), lit(0), lambda acc, x: acc + x
    )


def _parse_card(value: Column) -> Column:
    digits = _extract_integers(value)
    inner = F.slice(digits, 2, size(digits) - 2)
    return when(_luhn_sum(digits) % 10 == 0, _decimal_places(inner))


def _format_card(value: Column, inner: Column) -> Column:
    payload = concat(F.slice(_extract_integers(value), 1, 1), inner)
    check_digit = pmod(-_luhn_sum(array_append(payload, 0)), lit(10))
    return _replace_digits(value, array_append(payload, check_digit))


# Preserves the first digit, which identifies the card network, and recomputes the check digit.
PAYMENT_CARD = PiiFormat(
    "card",
    r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{4,5}",
    _parse_card,
    _format_card,
)


def _iban_remainder(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = concat(substr(value, lit(5)), left(value, lit(4)))
    return aggregate(_extract_matches(rotated, r"\w"), lit(0), update_remainder)


def _parse_iban(value: Column) -> Column:
    account_digits = _extract_integers(substr(value, lit(5)))
    return when(_iban_remainder(value) == 1, _decimal_places(account_digits))


def _format_iban(value: Column, digits: Column) -> Column:
    country = left(value, lit(2))
    account = _replace_digits(substr(value, lit(5)), digits)
    check_digits = 98 - _iban_remainder(concat(country, lit("00"), account))
    return format_string("%s%02d%s", country, check_digits, account)


# Preserves the letters and recomputes the check digits.
IBAN = PiiFormat(
    "iban",
    r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7} [A-Z\d]{0,3}\d)",
    _parse_iban,
    _format_iban,
)


def _build_phone_format(
    pattern: str, prefix_length: Callable[[Column], Column]
) -> PiiFormat:
    def parse_phone(value: Column) -> Column:
        digits = _extract_integers(value)
        return _decimal_places(F.slice(digits, prefix_length(digits) + 1, size(digits)))

    def format_phone(value: Column, new_digits: Column) -> Column:
        digits = _extract_integers(value)
        return _replace_digits(
            value, concat(F.slice(digits, 1, prefix_length(digits)), new_digits)
        )

    return PiiFormat("phone", pattern, parse_phone, format_phone)


# Both formats preserve the country code, which has at most three digits.
NORTH_AMERICAN_PHONE = _build_phone_format(
    r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}|\+1 ?\d{3} ?\d{3} ?\d{4}",
    lambda digits: size(digits) - 10,
)
INTERNATIONAL_PHONE = _build_phone_format(
    r"\+[2-9](?:(?:[ -]|\) ?| ?\()?\d){8,14}(?!/\d)", lambda _: lit(3)
)


def _parse_ssn(value: Column) -> Column:
    area, group, serial = (_extract_integers(value, r"\d+")[i] for i in range(3))
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    area = area - 1 - (area > 666).cast("int")
    return when(
        is_valid, array(place(area, 898), place(group - 1, 99), place(serial - 1, 9999))
    )


def _format_ssn(_: Column, digits: Column) -> Column:
    area = digits[0] + 1 + (digits[0] >= 665).cast("int")
    return format_string("%03d-%02d-%04d", area, digits[1] + 1, digits[2] + 1)


SOCIAL_SECURITY = PiiFormat("ssn", r"\d{3}-\d{2}-\d{4}", _parse_ssn, _format_ssn)


def _by_octet_length(
    octet: Column, one_digit: int, two_digits: int, three_digits: int
) -> Column:
    return (
        when(octet < 10, one_digit)
        .when(octet < 100, two_digits)
        .otherwise(three_digits)
    )


def _parse_ipv4(value: Column) -> Column:
    def encode_octet(octet: Column) -> Column:
        lower_bound = _by_octet_length(octet, 0, 10, 100)
        radix = _by_octet_length(octet, 10, 90, 156)
        return place(octet - lower_bound, radix)

    octets = _extract_integers(value, r"\d+")
    return when(array_max(octets) < 256, transform(octets, encode_octet))


def _format_ipv4(value: Column, digits: Column) -> Column:
    lower_bounds = transform(
        _extract_integers(value, r"\d+"),
        lambda octet: _by_octet_length(octet, 0, 10, 100),
    )
    return array_join(
        zip_with(lower_bounds, digits, lambda a, b: (a + b).cast("string")), "."
    )


# Preserves the number of digits in each octet.
IPV4 = PiiFormat(
    "ipv4", r"(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})", _parse_ipv4, _format_ipv4
)

_BASE_DATE = "1900-01-01"
# Dates up to the 12th of a month (early) are ambiguous, as the day could be read as a month. From
# 1900 to 2099 there are 200 * 144 of them, and 177 * 250 unambiguous (late) ones counting 1899-12-31.
_EARLY_RADICES = (200, 144)
_LATE_RADICES = (177, 250)
_UNAMBIGUOUS_DAYS_PER_MONTH = 365.2425 / 12 - 12


def _is_ambiguous_date(date: Column) -> Column:
    return day(date) <= 12


def _date_radices(date: Column) -> list[Column]:
    radix_pairs = zip(_EARLY_RADICES, _LATE_RADICES)
    return [
        when(_is_ambiguous_date(date), early).otherwise(late)
        for early, late in radix_pairs
    ]


def _date_to_index(date: Column) -> Column:
    """Return the date's zero-based index, numbering ambiguous and unambiguous dates separately."""
    months = 12 * (year(date) - 1900) + month(date) - 1
    unambiguous_index = datediff(date, lit(_BASE_DATE)) + 1 - 12 * (months + 1)
    return when(_is_ambiguous_date(date), 12 * months + day(date) - 1).otherwise(
        unambiguous_index
    )


def _ambiguous_date_from_index(number: Column) -> Column:
    return date_add(add_months(lit(_BASE_DATE), (number / 12).cast("int")), number % 12)


def _unambiguous_date_from_index(number: Column) -> Column:
    def build_candidate(months: Column) -> Column:
        return date_add(lit(_BASE_DATE), number - 1 + 12 * (months + 1))

    approx_months = (number / _UNAMBIGUOUS_DAYS_PER_MONTH).cast("int")
    candidates = transform(
        sequence(approx_months - 1, approx_months + 1), build_candidate
    )
    return F.filter(
        candidates,
        lambda date: ~_is_ambiguous_date(date) & (_date_to_index(date) == number),
    )[0]


def date_format(regex_by_format: Mapping[str, str]) -> PiiFormat:
    """Build a format for valid dates from 1900 to 2099, using the first matching Spark date format.

    Ambiguous and unambiguous dates are permuted separately. A date that only parses day-first
    therefore gets a pseudonym that also only parses day-first, and never collides with another's.
    """

    def with_parsed_date(
        value: Column, func: Callable[[Column, Column], Column]
    ) -> Column:
        def matches_format(fmt: str) -> Column:
            return (
                value.rlike(f"^{regex_by_format[fmt]}$")
                & try_to_date(value, fmt).isNotNull()
            )

        def parse_and_apply(fmt: Column) -> Column:
            return let(
                call_function("try_to_date", value, fmt), lambda date: func(date, fmt)
            )

        return let(
            coalesce(*(when(matches_format(fmt), fmt) for fmt in regex_by_format)),
            parse_and_apply,
        )

    def parse_date(value: Column) -> Column:
        def encode_date(date: Column, _: Column) -> Column:
            index, (high_radix, low_radix) = _date_to_index(date), _date_radices(date)
            encoded = array(
                place(index / low_radix, high_radix),
                place(index % low_radix, low_radix),
            )
            return when(index.between(0, high_radix * low_radix - 1), encoded)

        return with_parsed_date(value, encode_date)

    def format_date(value: Column, digits: Column) -> Column:
        def replace_date(date: Column, fmt: Column) -> Column:
            index = digits[0] * _date_radices(date)[1] + digits[1]
            new_date = when(
                _is_ambiguous_date(date), _ambiguous_date_from_index(index)
            ).otherwise(let(index, _unambiguous_date_from_index))
            return call_function("date_format", new_date, fmt)

        return with_parsed_date(value, replace_date)

    return PiiFormat(
        "date",
        "|".join(dict.fromkeys(regex_by_format.values())),
        parse_date,
        format_date,
    )


_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
_SHORT_MONTH = "(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)"
DATE = date_format(
    {
        "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
        "yyyy/MM/dd": r"\d{4}/\d\d/\d\d",
        "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
        "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
        "dd/MM/yyyy": r"\d\d/\d\d/\d{4}",
        "MM-dd-yyyy": r"\d\d-\d\d-\d{4}",
        "dd-MM-yyyy": r"\d\d-\d\d-\d{4}",
        "M/d/yyyy": r"\d\d?/\d\d?/\d{4}",
        "d/M/yyyy": r"\d\d?/\d\d?/\d{4}",
        "MMMM d, yyyy": rf"{_MONTH} \d\d?, \d{{4}}",
        "d MMMM yyyy": rf"\d\d? {_MONTH} \d{{4}}",
        "MMM d, yyyy": rf"{_SHORT_MONTH} \d\d?, \d{{4}}",
        "d MMM yyyy": rf"\d\d? {_SHORT_MONTH} \d{{4}}",
    }
)

# Each character of an email address is replaced by one from the same alphabet and case.
_LOWERCASE_ALPHABETS = (
    string.ascii_lowercase,
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "αβγδεζηθικλμνξοπρστυφχψω",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)
_ALPHABETS = [
    string.digits,
    *_LOWERCASE_ALPHABETS,
    *map(str.upper, _LOWERCASE_ALPHABETS),
]
_EMAIL_CHAR_PATTERN = rf"[{''.join(_ALPHABETS)}](?![^.@]{{0,63}}$)"


def _find_alphabet(character: Column) -> Column:
    return F.filter(lit(_ALPHABETS), lambda alphabet: alphabet.contains(character))[0]


def _parse_email(value: Column) -> Column:
    def encode_character(character: Column) -> Column:
        alphabet = _find_alphabet(character)
        return place(position(character, alphabet) - 1, length(alphabet))

    return transform(_extract_matches(value, _EMAIL_CHAR_PATTERN), encode_character)


def _format_email(value: Column, digits: Column) -> Column:
    def replace_character(character: Column, digit: Column) -> Column:
        return substr(_find_alphabet(character), digit + 1, lit(1))

    characters = zip_with(
        _extract_matches(value, _EMAIL_CHAR_PATTERN), digits, replace_character
    )
    return interleave(split(value, _EMAIL_CHAR_PATTERN), characters)


# Preserves punctuation and the top-level domain.
EMAIL = PiiFormat(
    "email",
    r"[\p{L}\p{N}._%+-]{1,64}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,63}",
    _parse_email,
    _format_email,
)

# If several formats accept a value, the first takes precedence.
FORMATS = (
    EMAIL,
    IBAN,
    PAYMENT_CARD,
    NORTH_AMERICAN_PHONE,
    INTERNATIONAL_PHONE,
    SOCIAL_SECURITY,
    IPV4,
    DATE,
)
