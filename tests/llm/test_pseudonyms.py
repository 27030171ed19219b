"""Every address, number and key here is made up for the test."""

import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address
from random import Random

import pytest
from pyspark.sql.functions import array, col, length, lit

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_words,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_physical_plan
from velolake.llm import queries
from velolake.llm.feistel import permute, place
from velolake.llm.pseudonyms import pseudonymize


def extract_digits(text):
    return re.sub(r"\D", "", text)


def is_card(text):
    weighted_digits = (
        int(digit) * (1 + i % 2) for i, digit in enumerate(extract_digits(text)[::-1])
    )
    return sum(value // 10 + value % 10 for value in weighted_digits) % 10 == 0


def is_iban(text):
    rearranged = (text[4:] + text[:4]).replace(" ", "")
    return int("".join(str(int(char, 36)) for char in rearranged)) % 97 == 1


def is_social_security(text):
    area, group, serial = map(int, text.split("-"))
    return 0 < area < 900 and area != 666 and group and serial


def shape(text):
    return [
        (char.isdigit(), char.isupper()) if char.isalnum() else char for char in text
    ]


VALIDATOR_BY_VALUE = {
    "4111111111111111": is_card,
    "4111 1111 1111 1111": is_card,
    "5500-0000-0000-0004": is_card,
    "3782 822463 10005": is_card,
    "DE89370400440532013000": is_iban,
    "GB82 WEST 1234 5698 7654 32": is_iban,
    "665-01-0001": is_social_security,
    "899-99-9999": is_social_security,
    "0.10.100.255": IPv4Address,
    "192.0.2.99": IPv4Address,
    "2024-02-29": date.fromisoformat,
    "1900-01-01": date.fromisoformat,
    "31.12.2099": lambda text: datetime.strptime(text, "%d.%m.%Y"),
    "02/29/2024": lambda text: datetime.strptime(text, "%m/%d/%Y"),
    "25/03/1984": lambda text: datetime.strptime(text, "%d/%m/%Y"),
    "25-03-1984": lambda text: datetime.strptime(text, "%d-%m-%Y"),
    "1984/03/05": lambda text: datetime.strptime(text, "%Y/%m/%d"),
    "+1 (017) 555-0113": lambda text: text.startswith("+1 ("),
    "017.555.0113": bool,
    "+44 20 7946 0958": lambda text: text.startswith("+44 "),
    "Zoë.O_Neil+7@mail3.example.com": lambda text: text.endswith(".com"),
}


def replaced(spark, texts, key="test key", **options):
    rows = collect_by_id(pseudonymize(documents(spark, texts), key, **options))
    return [rows[doc_id]["text"] for doc_id in range(len(texts))]


def test_feistel_network_is_an_invertible_permutation(spark):
    def to_mixed_radix(digits):
        return array(*(place(digits[i], radix) for i, radix in enumerate([7, 10, 3])))

    digits_df = spark.range(210).selectExpr(
        "array(id DIV 30, id DIV 3 % 10, id % 3) AS plain"
    )
    permuted_df = digits_df.withColumn(
        "hidden", permute(to_mixed_radix(col("plain")), lit("k"))
    )
    rows = permuted_df.withColumn(
        "back", permute(to_mixed_radix(col("hidden")), lit("k"), True)
    ).collect()
    assert sorted(row.hidden for row in rows) == [row.plain for row in rows]
    assert all(row.back == row.plain for row in rows)
    assert sum(row.hidden == row.plain for row in rows) < 6


def test_pseudonyms_are_valid_format_preserving_and_reversible(spark):
    texts = [f"see ({value})." for value in VALIDATOR_BY_VALUE]
    pseudonymized = replaced(spark, texts)
    for (value, is_valid), text in zip(VALIDATOR_BY_VALUE.items(), pseudonymized):
        pseudonym = text.removeprefix("see (").removesuffix(").")
        assert (
            pseudonym != value
            and shape(pseudonym) == shape(value)
            and is_valid(pseudonym)
        )
    assert replaced(spark, pseudonymized, inverse=True) == texts
    assert set(replaced(spark, texts, key="another key")).isdisjoint(pseudonymized)


def test_pseudonyms_are_consistent_across_documents_and_formats(spark):
    cards = replaced(spark, ["4111111111111111", "x 4111-1111-1111-1111!!"])
    phones = replaced(spark, ["+1 (202) 555-0113", "202-555-0113", "+12025550113"])
    emails = replaced(spark, ["ann.9@example.org", "ANN.9@EXAMPLE.ORG"])
    date_formats = [
        "%Y-%m-%d",
        "%d.%m.%Y",
        "%m/%d/%Y",
        "%d/%m/%Y",
        "%B %d, %Y",
        "%d %B %Y",
    ]
    dates = replaced(spark, [date(1984, 3, 25).strftime(fmt) for fmt in date_formats])
    assert (
        len({extract_digits(card) for card in cards})
        == len({extract_digits(phone)[-10:] for phone in phones})
        == 1
    )
    assert emails[0] == emails[1].lower() != "ann.9@example.org"
    (pseudonymized_date,) = set(map(datetime.strptime, dates, date_formats))
    assert pseudonymized_date != datetime(1984, 3, 25)


def test_date_pseudonyms_do_not_collide_across_day_first_and_month_first_formats(spark):
    dates = [date(1899, 12, 31) + timedelta(offset) for offset in range(73_050)]
    formatted_dates = sorted(
        {day.strftime(fmt) for day in dates for fmt in ("%m/%d/%Y", "%d/%m/%Y")}
    )
    texts = [" ".join(formatted_dates[offset::12]) for offset in range(12)]
    pseudonymized = replaced(spark, texts)
    assert sorted(" ".join(pseudonymized).split()) == formatted_dates
    assert (
        replaced(spark, pseudonymized[:1], inverse=True)
        == texts[:1]
        != pseudonymized[:1]
    )


def test_short_date_formats_share_a_pseudonym_and_round_trip_to_the_same_date(spark):
    format_by_text = {
        "1984-03-25": "%Y-%m-%d",
        "3/25/1984": "%m/%d/%Y",
        "25/3/1984": "%d/%m/%Y",
        "Mar 25, 1984": "%b %d, %Y",
        "25 Mar 1984": "%d %b %Y",
    }
    pseudonymized = replaced(spark, list(format_by_text))
    (pseudonymized_date,) = set(
        map(datetime.strptime, pseudonymized, format_by_text.values())
    )
    restored = [
        text.replace("March", "Mar")
        for text in replaced(spark, pseudonymized, inverse=True)
    ]
    (restored_date,) = set(map(datetime.strptime, restored, format_by_text.values()))
    assert pseudonymized_date != restored_date == datetime(1984, 3, 25)


def test_adjacent_values_are_pseudonymized_independently(spark):
    pseudonyms = replaced(spark, list(VALIDATOR_BY_VALUE))
    pairs = [
        (i, j)
        for i in range(len(VALIDATOR_BY_VALUE))
        for j in range(len(VALIDATOR_BY_VALUE))
    ]
    values = list(VALIDATOR_BY_VALUE)
    pseudonymized_pairs = replaced(
        spark, [f"{values[i]} {values[j]}" for i, j in pairs]
    )
    assert pseudonymized_pairs == [f"{pseudonyms[i]} {pseudonyms[j]}" for i, j in pairs]


def test_invalid_identifiers_and_texts_without_pii_are_unchanged(spark):
    near_matches = [
        "order 4111111111111112 of 12345678901234567890123",
        "DE88370400440532013000, 666-12-3456 and 123-00-4567",
        "version 1.2.3, 1.2.3.4.5 or 256.1.1.1; pi is 3.4111111111111111",
        "2023-02-29, 1850-01-01, 13/13/2020 and June 31, 2020",
        "a@b, @handle, License 2.0 and id4111111111111111",
    ]
    assert (
        replaced(spark, near_matches + EDGE_CASE_TEXTS)
        == near_matches + EDGE_CASE_TEXTS
    )


def test_preserves_other_columns_for_long_duplicate_and_null_id_rows(spark):
    long_text = " ".join(
        generate_words(Random(1), 200_000) + ["x" * 100_000] + ["192.0.2.1"] * 2000
    )
    docs_df = with_conflicting_columns(
        documents(spark, [long_text, long_text, None], [1, 1, None])
    )
    pseudonymized_df = pseudonymize(docs_df, "test key")
    assert_same_rows(
        pseudonymized_df.drop("text", "n_replaced"), docs_df.drop("text", "n_replaced")
    )
    summary_df = pseudonymized_df.select(
        "n_replaced", length("text"), col("text").contains("192.0.2.1")
    )
    assert_same_rows(
        summary_df, [(2000, len(long_text), False)] * 2 + [(0, None, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert replaced(spark, []) == []


@pytest.mark.parametrize("node", ["Python", "Arrow", "Pandas", "Exchange"])
def test_plan_has_no_python_udfs_or_shuffles(spark, sample_dir, node):
    assert node not in get_physical_plan(
        queries.pseudonymized_documents(spark, sample_dir)
    )


def test_sample_corpus_pii_is_replaced_and_round_trips(spark, sample_dir):
    docs_df = queries.read_table(spark, sample_dir, "documents").select(
        "doc_id", "text"
    )
    pseudonymized_df = queries.pseudonymized_documents(spark, sample_dir)
    pseudonymized_by_id = collect_by_id(pseudonymized_df)
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\(\d{3}\) \d{3}-\d{4}|\b(?:\d{1,3}\.){3}\d{1,3}\b"
    )
    matches = [
        (doc_id, value)
        for doc_id, text in docs_df.collect()
        for value in pii_pattern.findall(text or "")
    ]
    assert matches and not [
        value
        for doc_id, value in matches
        if value in pseudonymized_by_id[doc_id]["text"]
    ]
    restored_df = pseudonymize(
        pseudonymized_df, queries.get_pseudonym_key(spark), inverse=True
    )
    assert_same_rows(restored_df.drop("n_replaced"), docs_df)
