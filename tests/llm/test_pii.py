import re
from datetime import date, datetime, timedelta

import pytest

from punchcard.llm import pii, queries
from punchcard.llm.feistel import FeistelCipher
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    assert_extra_columns_preserved,
    documents,
    sort_rows,
    collect_sorted_rows,
    stored,
)

# The key and all PII in this file are synthetic test data.
KEY = b"test key"
TOKEN = 'api_token = "0123456789abcdef0123456789abcdef"'
PII_SAMPLES = [
    ("card", "4111111111111111"),
    ("card", "5500 0000 0000 0004"),
    ("card", "3782-822463-10005"),
    ("iban", "GB82 WEST 1234 5698 7654 32"),
    ("iban", "DE89370400440532013000"),
    ("iban", "BE68 5390 0754 7034"),
    ("iban", "ES9121000418450200051332"),
    ("ssn", "123-45-6789"),
    ("ip_address", "192.0.2.17"),
    ("phone", "+1 (017) 555-0113"),
    ("phone", "212.555.0100"),
    ("phone", "+44 20 7946 0958"),
    ("phone", "+442079460958"),
    ("phone", "+44 (0)20 7946 0958"),
    ("phone", "+33 1 99 00 12 34"),
    ("date", "1984-02-29"),
    ("date", "12/03/2021"),
    ("date", "31.12.1999"),
    ("email", "Ann.Roe7@mail.example.com"),
    ("email", "ñandú.08@example.org"),
]


def replaced(text, key=KEY, backwards=False):
    return pii.pseudonymise_text(text, FeistelCipher(key, backwards))[0]


def passes_luhn(number):
    doubled = "".join(str(2 * int(digit)) for digit in number[-2::-2])
    return sum(map(int, doubled + number[::-2])) % 10 == 0


def shape(text):
    return [
        "9" if c.isdigit() else "A" if c.isupper() else "a" if c.isalpha() else c
        for c in text
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_cipher_is_invertible_permutation_without_fixed_points(size):
    ciphertexts = [
        FeistelCipher(KEY).number("test", value, size) for value in range(size)
    ]
    assert sorted(ciphertexts) == list(range(size))
    assert size == 1 or all(
        ciphertext != value for value, ciphertext in enumerate(ciphertexts)
    )
    assert [
        FeistelCipher(KEY, True).number("test", ciphertext, size)
        for ciphertext in ciphertexts
    ] == list(range(size))


@pytest.mark.parametrize("kind, value", PII_SAMPLES)
def test_pseudonym_is_distinct_valid_and_format_preserving(kind, value):
    text, findings = pii.pseudonymise_text(f"é ({value}).\nEnd", FeistelCipher(KEY))
    pseudonym = text[3:-6]
    assert findings == [(kind, 3, 3 + len(value))]
    assert pseudonym != value and shape(pseudonym) == shape(value)
    assert pseudonym != replaced(value, b"another key")
    assert replaced(pseudonym, backwards=True) == value


def test_adjacent_values_are_replaced_independently():
    values = [value for _, value in PII_SAMPLES] + [TOKEN]
    for sample in values:
        for neighbour in [
            *values,
            "24 hours",
            "7",
            "2021",
            "BIC GKCCBEBB",
            "EUR",
            "IBAN",
            "A",
        ]:
            for pair in ((sample, neighbour), (neighbour, sample)):
                assert replaced(" ".join(pair)) == " ".join(map(replaced, pair))
                assert replaced(replaced(" ".join(pair)), backwards=True) == " ".join(
                    pair
                )


def test_variable_length_phone_match_does_not_consume_next_value():
    phone = "+49 30 901820"
    for value in ("12/03/2021", "192.0.2.17", "5500 0000 0000 0004"):
        assert replaced(f"{phone} {value}") == f"{replaced(phone)} {replaced(value)}"


def test_replaces_labelled_token_but_not_bare_checksum():
    label, secret, _ = TOKEN.split('"')
    text, findings = pii.pseudonymise_text(TOKEN, FeistelCipher(KEY))
    assert re.fullmatch(f'{label}"[0-9a-f]{{32}}"', text) and secret not in text
    assert findings == [("token", len(label) + 1, len(TOKEN) - 1)]
    assert replaced(f"Bearer {secret.upper()}")[7:] == text.split('"')[1].upper()
    for non_secret in (f"commit {secret}", "key: internationalisation 2"):
        assert replaced(non_secret) == non_secret


@pytest.mark.parametrize("layout", ["%d/%m/%Y", "%m/%d/%Y", "%d.%m.%Y"])
def test_dates_round_trip_in_day_first_and_month_first_formats(layout):
    days = [date(1900, 1, 1), date(2099, 12, 31)]
    days += [date(1999, 6, 1) + timedelta(n) for n in range(1812)]
    text = " ".join(day.strftime(layout) for day in days)
    assert len(set(replaced(text).split())) == len(days)
    assert replaced(replaced(text), backwards=True) == text


def test_pseudonyms_are_consistent_across_formats():
    def get_pseudonym_digits(text):
        return re.sub(r"\D", "", replaced(text))

    assert get_pseudonym_digits("4111 1111 1111 1111") == get_pseudonym_digits(
        "4111111111111111"
    )
    assert (
        get_pseudonym_digits("+1 (212) 555-0100")
        == get_pseudonym_digits("+12125550100")
        == "1" + get_pseudonym_digits("212-555-0100")
    )
    assert replaced("ANN@EXAMPLE.COM").lower() == replaced("ann@example.com")
    day = date.fromisoformat(replaced("2001-09-23"))
    assert replaced("2001-09-23T10:00:00") == f"{day}T10:00:00"
    for date_format in ("%m/%d/%Y", "%d/%m/%Y", "%d.%m.%Y", "%B %d, %Y", "%d %b %Y"):
        assert (
            datetime.strptime(
                replaced(date(2001, 9, 23).strftime(date_format)), date_format
            ).date()
            == day
        )


def test_candidates_that_fail_validation_are_unchanged():
    text = (
        "4111111111111112 GB83WEST12345698765432 666-45-6789 256.1.1.1 1.2.3.4.5 2023-02-29"
        " Version 2.0. pi 3.4111111111111111 a4111111111111111f @handle in 1999"
    )
    assert pii.pseudonymise_text(text, FeistelCipher(KEY)) == (text, [])


def test_preserves_edge_case_rows_and_pseudonymises_consistently_across_tasks(spark):
    phone_text = "call 212-555-0100"
    pii_rows = [
        (None, phone_text),
        (30, phone_text),
        (30, phone_text),
        (31, f"{'a' * 50_000}@example.com"),
    ]
    docs_df = documents(spark, EDGE_CASE_DOCS + pii_rows + [(32, "7" * 50_000)])
    result_df = pii.pseudonymise(docs_df, KEY)
    expected = (
        EDGE_CASE_DOCS
        + [(n, replaced(text)) for n, text in pii_rows]
        + [(32, "7" * 50_000)]
    )
    assert collect_sorted_rows(result_df, "doc_id", "text") == sort_rows(expected)
    assert_extra_columns_preserved(result_df, docs_df)
    assert collect_sorted_rows(
        pii.pseudonymise(result_df, KEY, backwards=True), "*"
    ) == collect_sorted_rows(docs_df, "*")
    assert pii.pseudonymise(documents(spark, []), KEY).count() == 0


def test_replaces_all_pii_in_stored_corpus(spark, data_dir):
    pii_pattern = re.compile(
        r"\S+@[\w.]+|\b\d{16}\b|\(\d{3}\) \d{3}-\d{4}|\b(?:\d+\.){3}\d+|\b[0-9a-fA-F]{30,}"
    )
    session = spark.newSession()
    with pytest.warns(UserWarning, match="anyone can undo"):
        queries.get_pseudonym_key(session, trial=True)
    session.conf.set(queries.PSEUDONYM_KEY_CONF, KEY.decode())
    result_df = queries.pseudonymised_documents(session, data_dir / "sf0.01")
    results_by_id = {row.doc_id: row for row in result_df.collect()}
    for doc_id, text in stored(data_dir / "sf0.01", "documents", "doc_id", "text"):
        values = [
            v for v in pii_pattern.findall(text) if not v.isdigit() or passes_luhn(v)
        ]
        assert results_by_id[doc_id].n_findings == len(values)
        assert not any(value in results_by_id[doc_id].text for value in values)
        assert replaced(results_by_id[doc_id].text, backwards=True) == text
