"""Tests that pseudonymization preserves format, validity and equality. All numbers, addresses and keys are synthetic."""

import random
import re
from datetime import date, datetime, timedelta
from hashlib import sha256

import xxhash
from pyspark.sql.functions import expr, lit

from tastemate.llm import queries
from tastemate.llm.pseudonyms import feistel, pseudonymize
from tests.llm.corpus import (
    collect_and_check_passthrough,
    documents,
    create_numbered_documents,
    generate_text,
    with_conflicting_columns,
)

KEY = "test key"

# Each PII type maps to equivalent formats of a single value.
PII_FORMAT_VARIANTS = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"],
    "iban": ["GB82WEST12345698765432", "GB82 WEST 1234 5698 7654 32"],
    "ssn": ["078-05-1120"],
    "phone": ["+1 (202) 555-0143", "202-555-0143", "+12025550143"],
    "email": ["Jo.doe7@mail.example.com"],
    "ipv4": ["192.0.2.17"],
    "date": [
        "1987-03-25",
        "25.3.1987",
        "03/25/1987",
        "25/03/1987",
        "25 March 1987",
        "March 25, 1987",
    ],
}
DATE_FORMATS = ["%Y-%m-%d", "%d.%m.%Y", "%m/%d/%Y", "%d/%m/%Y", "%d %B %Y", "%B %d, %Y"]
INVALID_PII_TEXT = "4111111111111112 GB83WEST12345698765432 666-05-1120 192.0.2.256 1.2.3.4.5 2023-02-29 x4111111111111111 3.14 +12"


def shape(value: str) -> str:
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", value)))


def extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def passes_luhn(number: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(extract_digits(number)[::-1])
        )
        % 10
        == 0
    )


def pseudonymize_variants(spark, key: str) -> dict[str, list[str]]:
    texts = [f"Née: {' or '.join(values)}." for values in PII_FORMAT_VARIANTS.values()]
    pseudonyms = {}
    for kind, row in zip(
        PII_FORMAT_VARIANTS,
        sorted(pseudonymize(create_numbered_documents(spark, texts), key).collect()),
    ):
        pseudonyms[kind] = [
            pseudonym.value for pseudonym in row.pseudonyms if pseudonym.kind == kind
        ]
        assert row.text == f"Née: {' or '.join(pseudonyms[kind])}."
    return pseudonyms


def reference_feistel(symbols: list[int], radices: list[int]) -> list[int]:
    state = list(symbols)
    for round_number in range(1, 11):
        other_half = [
            symbol for i, symbol in enumerate(state) if (i + round_number) % 2
        ]
        seed = xxhash.xxh64_intdigest(
            sha256(f"{KEY}|{round_number}|{radices}|{other_half}".encode())
            .hexdigest()
            .encode(),
            42,
        )
        for i in range(round_number % 2, len(state), 2):
            shift = int.from_bytes(
                xxhash.xxh64_digest(i.to_bytes(4, "little"), seed), signed=True
            )
            state[i] = (state[i] + shift) % radices[i]
    return state


def test_feistel_network_is_a_permutation(spark):
    symbols = expr("array(id % 10, id div 10 % 26, id div 260)")
    rows = (
        spark.range(780)
        .select(symbols, feistel(KEY, symbols, lit([10, 26, 3])))
        .toDF("old", "new")
        .collect()
    )
    assert sorted(row.new for row in rows) == sorted(row.old for row in rows)
    assert sum(row.new == row.old for row in rows) < 8
    assert all(row.new == reference_feistel(row.old, [10, 26, 3]) for row in rows)


def test_preserves_format_validity_and_equality(spark):
    pseudonyms = pseudonymize_variants(spark, KEY)
    for kind, values in PII_FORMAT_VARIANTS.items():
        assert not set(pseudonyms[kind]) & set(values)
        if kind not in ("ipv4", "date"):
            assert list(map(shape, pseudonyms[kind])) == list(map(shape, values))
            assert len({extract_digits(value)[-10:] for value in pseudonyms[kind]}) == 1
    assert passes_luhn(pseudonyms["card"][0]) and pseudonyms["card"][0][0] == "4"
    assert (
        int(
            "".join(
                str(int(c, 36))
                for c in pseudonyms["iban"][0][4:] + pseudonyms["iban"][0][:4]
            )
        )
        % 97
        == 1
    )
    assert [int(octet) < 256 for octet in pseudonyms["ipv4"][0].split(".")] == [
        True
    ] * 4
    assert pseudonyms["email"][0].endswith("@mail.example.com")
    assert len(set(map(datetime.strptime, pseudonyms["date"], DATE_FORMATS))) == 1
    other_key_pseudonyms = pseudonymize_variants(spark, "another key")
    assert all(
        other_key_pseudonyms[kind] != pseudonyms[kind] for kind in PII_FORMAT_VARIANTS
    )


def test_distinct_values_get_distinct_pseudonyms(spark):
    dates = [str(date(1999, 12, 1) + timedelta(n)) for n in range(500)] + [
        "1900-01-01",
        "2099-12-31",
    ]
    cards = [
        number
        for number in map(str, range(4000_0000_0000_0000, 4000_0000_0000_3000))
        if passes_luhn(number)
    ]
    ssns = [f"{area:03}-99-9999" for area in range(1, 900) if area != 666]
    rows = sorted(
        pseudonymize(
            create_numbered_documents(spark, map(" ".join, [dates, cards, ssns])), KEY
        ).collect()
    )
    new_dates, new_cards, new_ssns = (
        {pseudonym.value for pseudonym in row.pseudonyms} for row in rows
    )
    assert list(map(len, (new_dates, new_cards, new_ssns))) == list(
        map(len, (dates, cards, ssns))
    )
    assert all(
        1900 <= date.fromisoformat(day).year < 2100 for day in new_dates
    ) and all(map(passes_luhn, new_cards))
    assert all(
        re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", ssn)
        for ssn in new_ssns
    )


def test_detects_pii_adjacent_to_other_numbers(spark):
    values = [
        "4111 1111 1111 1111",
        "BE68 5390 0754 7034",
        "GB82 WEST 1234 5698 7654 32",
        "202 555 0143",
        "1850-03-25",
    ]
    templates = ["{}", "in 2024 {} was used", "{} 100 EUR", "{0} {0}", "7 {} 1000 2000"]
    texts = [template.format(value) for value in values for template in templates]
    rows = iter(
        sorted(pseudonymize(create_numbered_documents(spark, texts), KEY).collect())
    )
    for value in values:
        actual = [next(rows).text for _ in templates]
        assert actual[0] != value and actual == [
            template.format(actual[0]) for template in templates
        ]


def test_cards_in_consecutive_digit_groups_match_left_to_right_scan(spark):
    rng = random.Random(0)
    groups = [f"{rng.randrange(10_000):04}" for _ in range(3000)]
    card_starts = []
    for i in range(len(groups) - 3):
        if i >= (card_starts[-1] + 4 if card_starts else 0) and passes_luhn(
            "".join(groups[i : i + 4])
        ):
            card_starts.append(i)
    texts = [
        " ".join(groups),
        "; ".join(" ".join(groups[i : i + 4]) for i in card_starts),
    ]
    contiguous_row, delimited_row = sorted(
        pseudonymize(create_numbered_documents(spark, texts), KEY).collect()
    )
    for i, pseudonym in zip(card_starts, delimited_row.pseudonyms, strict=True):
        groups[i : i + 4] = pseudonym.value.split()
    assert len(card_starts) > 100 and contiguous_row.text == " ".join(groups)


def test_date_pseudonyms_do_not_collide_across_formats(spark):
    dates = [date(1980, 1, 1) + timedelta(n) for n in range(2000)] + [
        date(year, 2, 29) for year in range(1904, 2100, 4)
    ]
    slash_dates = sorted(
        {
            f"{day:{date_format}}"
            for day in dates
            for date_format in ("%m/%d/%Y", "%d/%m/%Y")
        }
    )
    years = (1, 99, 100, 1582, 1899, 2100, 9999)
    extreme_dates = [
        f"{year:04}-{month_day}"
        for year in years
        for month_day in ("01-01", "10-10", "12-31")
    ]
    rows = sorted(
        pseudonymize(
            create_numbered_documents(
                spark, map(", ".join, [slash_dates, extreme_dates])
            ),
            KEY,
        ).collect()
    )
    assert [len({pseudonym.value for pseudonym in row.pseudonyms}) for row in rows] == [
        len(slash_dates),
        len(extreme_dates),
    ]
    assert shape(rows[1].text) == shape(", ".join(extreme_dates))


def test_default_key_logs_warning(spark, small_dir, caplog):
    queries.pseudonymized_documents(spark, small_dir)
    assert queries.KEY_SETTING in caplog.text


def test_edge_case_rows(spark, capsys):
    long_text = generate_text(0, 200_000) + "x" * 100_000
    rows = [
        (0, None),
        (1, ""),
        (2, INVALID_PII_TEXT),
        (3, f"{long_text} 192.0.2.17"),
        *[(None, f"192.0.2.17 {INVALID_PII_TEXT}")] * 2,
    ]
    result_df = pseudonymize(
        with_conflicting_columns(documents(spark, rows), "pseudonyms"), KEY
    )
    actual = collect_and_check_passthrough(result_df)
    ip_pseudonym = actual[3]["pseudonyms"][0]["value"]
    assert [row["text"] for row in actual] == [
        text and text.replace("192.0.2.17", ip_pseudonym) for _, text in rows
    ]
    assert [len(row["pseudonyms"]) for row in actual] == [0, 0, 0, 1, 1, 1]
    assert pseudonymize(documents(spark, []), KEY).count() == 0
    result_df.explain()
    assert not re.search("Python|Exchange", capsys.readouterr().out)
