"""Round-trip tests for pseudonymization. All keys and personal data here are synthetic."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from tests.llm.corpus import (
    assert_extra_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
)
from tests.support import collect_sorted_rows
from tillhouse.llm.feistel import Feistel
from tillhouse.llm.pseudonyms import pseudonymize, replace_pii_values

KEY = b"made up for the tests"
PII_SAMPLES = {
    "Jo.Doe+news@mail7.example.com": "email",
    "DE89 3704 0044 0532 0130 00": "iban",
    "GB82WEST12345698765432": "iban",
    "4111111111111111": "card",
    "5555-5555-5555-4444": "card",
    "3782 822463 10005": "card",
    "078-05-1120": "ssn",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "192.0.2.17": "ip_address",
    "2001:db8:85a3::8a2e:370:7334": "ip_address",
    "00:00:5E:00:53:AF": "mac_address",
    "00-00-5e-00-53-af": "mac_address",
    "ghp_madeUpForTheTests0123456789": "secret",
    "1984-02-29": "date",
    "1984/02/29": "date",
    "02/29/1984": "date",
    "29.02.1984": "date",
}


def pseudonymize_value(value: str, key: bytes = KEY) -> str:
    return replace_pii_values(value, Feistel(key))[0]


@pytest.mark.parametrize("size", [1, 2, 10, 97, 1000])
def test_cipher_is_invertible_permutation(size):
    permuted = [Feistel(KEY).permute(value, size, "test") for value in range(size)]
    inverse = Feistel(KEY, backwards=True)
    assert [inverse.permute(value, size, "test") for value in permuted] == sorted(
        permuted
    )
    assert sorted(permuted) == list(range(size))


@pytest.mark.parametrize("value", PII_SAMPLES)
def test_pseudonym_is_valid_and_preserves_format(value):
    def get_format_mask(text: str) -> str:
        return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub("[0-9]", "9", text)))

    text = f"Für «{value}», bitte {value}."
    for key in (bytes([byte]) for byte in range(40)):
        replaced, spans = replace_pii_values(text, Feistel(key))
        detected = [(pii_type, text[start:end]) for pii_type, start, end in spans]
        assert detected == [(PII_SAMPLES[value], value)] * 2
        assert value not in replaced and get_format_mask(replaced) == get_format_mask(
            text
        )
        assert replace_pii_values(replaced, Feistel(key, backwards=True)) == (
            text,
            spans,
        )


def test_pseudonyms_match_across_formats_but_differ_across_keys():
    pseudonymized_date = dt.date.fromisoformat(pseudonymize_value("1984-02-29"))
    assert pseudonymize_value("02/29/1984") == f"{pseudonymized_date:%m/%d/%Y}"
    assert pseudonymize_value("4111 1111 1111 1111").replace(
        " ", ""
    ) == pseudonymize_value("4111111111111111")
    assert pseudonymize_value("+1 202-555-0143") == "+1 " + pseudonymize_value(
        "202-555-0143"
    )
    assert pseudonymize_value("JO@EXAMPLE.COM").lower() == pseudonymize_value(
        "jo@example.com"
    )
    assert pseudonymize_value("4111111111111111", b"another key") != pseudonymize_value(
        "4111111111111111"
    )


@pytest.mark.parametrize(
    "layout", ['token = "{}"!', "DB_PASSWORD={}.", '{{"api-key": "{}"}}']
)
@pytest.mark.parametrize(
    "secret", ["0123456789abcdef" * 2, "Made-up/4.tests", "1234567z"]
)
def test_replaces_assigned_secret_and_preserves_variable_name(layout, secret):
    text = layout.format(secret)
    start = text.index(secret)
    for key in (bytes([byte]) for byte in range(40)):
        replaced, spans = replace_pii_values(text, Feistel(key))
        assert spans == [("secret", start, start + len(secret))]
        pseudonym = replaced[start : start + len(secret)]
        assert pseudonym != secret and replaced == layout.format(pseudonym)
        assert bool(re.search("[g-z]", pseudonym.lower())) == bool(
            re.search("[g-z]", secret)
        )
        assert replace_pii_values(replaced, Feistel(key, backwards=True)) == (
            text,
            spans,
        )


def test_api_key_has_same_pseudonym_with_and_without_bearer_prefix():
    secret = "sk-madeUpForTheTests0123456789"
    assert (
        pseudonymize_value(f"Bearer {secret}")
        == f"Bearer {pseudonymize_value(secret)}"
        != f"Bearer {secret}"
    )


def test_ignores_code_and_prose_that_only_mention_secrets():
    text = (
        "token = next_token password: required secret = base64.b64decode(x) token=12345678 "
        "commit 0123456789abcdef0123 sk-learn2 at 12:30:45 a[1000::2] face::add::bed"
    )
    assert replace_pii_values(text, Feistel(KEY)) == (text, [])


def test_ignores_values_that_only_resemble_pii():
    text = (
        "4111111111111112 000-12-3456 2023-02-29 0001-01-01 256.1.1.1 1.2.3.4.5 v4.0 @home "
        "DE00370400440532013000 a4111111111111111b 1,299.00 12345678"
    )
    assert replace_pii_values(text, Feistel(KEY)) == (text, [])


def test_dataframe_round_trip_restores_original_text(spark):
    pii_rows = [
        (n, f"{generate_text(n, 3000 * (n == 1))} {value} end")
        for n, value in enumerate(PII_SAMPLES)
    ]
    docs_df = documents(spark, pii_rows + make_edge_case_rows(), clashing=True)
    pseudonymized_df = pseudonymize(docs_df, KEY)
    rows = pseudonymized_df.collect()
    assert not any(value in (row.text or "") for row in rows for value in PII_SAMPLES)
    assert sorted(row.doc_id for row in rows if row.pii_spans) == list(
        range(len(PII_SAMPLES))
    )
    assert_extra_columns_preserved(pseudonymized_df)
    restored_df = pseudonymize(pseudonymized_df, KEY, restore=True)
    assert collect_sorted_rows(restored_df, "doc_id", "text") == collect_sorted_rows(
        docs_df, "doc_id", "text"
    )


def test_empty_input_returns_no_rows(spark):
    assert pseudonymize(documents(spark, []), KEY).collect() == []
