"""Replace PII with keyed, format-preserving pseudonyms.

A pseudonym depends only on the key and the value, so equal values map consistently across
documents and runs without a lookup table, and the whole job is a single projection in the JVM.
"""

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    inline,
    lit,
    regexp_extract_all,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from velolake.llm.feistel import let, permute
from velolake.llm.personal_data import FORMATS, PiiFormat, interleave

# A match must not start inside a word or be part of a longer number.
_START_BOUNDARY = r"(?<![\p{L}\p{N}])(?<!\d[.-])"
_END_BOUNDARY = r"(?!(?<=\d)[.-]?\d)"


def _pseudonymize_value(
    value: Column, secret: str, formats: Sequence[PiiFormat], inverse: bool
) -> Column:
    """Return the replacement from the first format that accepts the value, or null if none does."""

    def try_format(fmt: PiiFormat) -> Column:
        def permute_and_format(parsed: Column) -> Column:
            digits = permute(parsed, lit(f"{secret}:{fmt.kind}"), inverse)
            return when(
                parsed.isNotNull(),
                let(digits, lambda new_digits: fmt.write(value, new_digits)),
            )

        return when(
            value.rlike(f"^(?:{fmt.pattern})$"),
            let(fmt.read(value), permute_and_format),
        )

    return coalesce(*map(try_format, formats))


def pseudonymize_column(
    text: Column,
    key: str,
    formats: Sequence[PiiFormat] = FORMATS,
    inverse: bool = False,
) -> Column:
    """Return a struct of `text` with all valid PII values replaced and their count, `n_replaced`."""
    secret = hashlib.sha256(key.encode()).hexdigest()
    pattern = f"{_START_BOUNDARY}(?:{'|'.join(fmt.pattern for fmt in formats)}){_END_BOUNDARY}"

    def replace_matches(matches: Column) -> Column:
        def build_result(pseudonyms: Column) -> Column:
            count = coalesce(array_size(array_compact(pseudonyms)), lit(0))
            replacements = zip_with(
                pseudonyms, matches, lambda new, old: coalesce(new, old)
            )
            new_text = when(count > 0, interleave(split(text, pattern), replacements))
            return struct(
                new_text.otherwise(text).alias("text"), count.alias("n_replaced")
            )

        pseudonymized = transform(
            matches, lambda value: _pseudonymize_value(value, secret, formats, inverse)
        )
        return let(pseudonymized, build_result)

    return let(regexp_extract_all(text, lit(pattern), 0), replace_matches)


def pseudonymize(
    docs: DataFrame,
    key: str,
    formats: Sequence[PiiFormat] = FORMATS,
    inverse: bool = False,
) -> DataFrame:
    """Pseudonymize the PII throughout each `text` and add the replacement count as `n_replaced`.

    The default formats are email addresses, phone, card, bank and social security numbers, IPv4
    addresses and dates. Each pseudonym is valid in its format. Invalid dates and numbers that fail
    a checksum or range check are left unchanged. With the same `key`, `inverse` restores the
    original values, though a date may gain or lose a leading zero, or have its month spelt out.
    The query plan contains a digest equivalent to the key, so keep event logs as private as the key.

    Null and empty texts are returned unchanged, with no replacements. Rows are processed
    independently. Other columns pass through, except that an existing `n_replaced` is overwritten.
    """
    # Use a generator so the struct is evaluated once rather than once per field.
    result = inline(array(pseudonymize_column(col("text"), key, formats, inverse)))
    input_df = docs.drop("n_replaced")
    result_df = input_df.select(struct("*").alias("doc"), result)
    columns = (
        col(name) if name == "text" else col("doc")[name] for name in input_df.columns
    )
    return result_df.select(*columns, "n_replaced").toDF(
        *input_df.columns, "n_replaced"
    )
