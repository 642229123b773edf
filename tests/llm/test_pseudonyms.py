"""All names, numbers and keys here are made up for the test."""

import re

import pytest
from pyspark.sql import functions as F

from loanpool.llm import pseudonyms


def replaced(spark, texts, key="test key"):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select(
        "i", pseudonyms.pseudonymise(F.col("text"), key).alias("p")).orderBy("i").collect()
    return [(r["p"]["text"], r["p"]["n_replaced"]) for r in rows]


def luhn(number: str) -> bool:
    digits = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(re.sub(r"\D", "", number)))]
    return sum(d - 9 * (d > 9) for d in digits) % 10 == 0


FORMATS = {
    "4111 1111 1111 1111": r"\d{4} \d{4} \d{4} \d{4}", "5500005555555559": r"\d{16}", "+1 (017) 555-7713": r"\+1 \(\d{3}\) \d{3}-\d{4}",
    "192.168.10.254": r"\d{1,3}(\.\d{1,3}){3}", "2024-02-29": r"\d{4}-\d{2}-\d{2}", "31/12/1999": r"\d{2}/\d{2}/\d{4}",
    "123-45-6789": r"\d{3}-\d{2}-\d{4}", "some.one@mail.example.com": r"\S+@mail\.invalid", "24be64439e3e49cf46b2d7c90f3602a3d0b907ff": "[0-9a-f]{40}",
    "555-123-4567": r"\d{3}-\d{3}-\d{4}", "555.123.4567": r"\d{3}\.\d{3}\.\d{4}", "1-555-123-4567": r"1-\d{3}-\d{3}-\d{4}",
    "12/31/1999": r"(0\d|1[0-2])/(1[3-9]|[23]\d)/\d{4}", "1/2/1999": r"\d{1,2}/\d{1,2}/\d{4}", "31.12.1999": r"\d{2}\.\d{2}\.\d{4}",
    "DE89 3704 0044 0532 0130 00": r"DE\d\d( \d{4}){4} \d\d", "GB82WEST12345698765432": r"GB\d\dWEST\d{14}",
}


def test_formats_stay_and_equal_values_stay_equal(spark):
    texts = [f"first {value}, then {value}!" for value in FORMATS]
    for (text, n), (value, pattern) in zip(replaced(spark, texts), FORMATS.items()):
        first, second = re.fullmatch(r"first (.*), then (.*)!", text).groups()
        assert n == 2 and first == second != value and re.fullmatch(pattern, first), value
        if luhn(value) and len(value) > 13 and "@" not in value and value[0] in "45":
            assert luhn(first)


@pytest.mark.parametrize("text", ["4111111111111112", "2023-02-29", "999.1.1.1", "000-12-3456", "version 1.2.3",
                                  "13/32/1999", "31.13.1999", "DE88 3704 0044 0532 0130 00", "5 apples", "", "a@b"])
def test_invalid_values_stay(spark, text):
    assert replaced(spark, [text]) == [(text, 0)]


def test_pseudonyms_of_ibans_have_valid_check_digits(spark):
    ibans = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "NO93 8601 1117 947", "FR14 2004 1010 0505 0001 3M02 606"]
    for iban, (text, n) in zip(ibans, replaced(spark, [f"{iban} AND MORE" for iban in ibans])):
        new = text.removesuffix(" AND MORE").replace(" ", "")
        assert n == 1 and new != iban.replace(" ", "") and int("".join(str(int(c, 36)) for c in new[4:] + new[:4])) % 97 == 1


def test_a_card_number_after_a_word_like_an_iban_is_replaced(spark):
    [(text, n)] = replaced(spark, ["AT20 4111 1111 1111 1111"])
    assert n == 1 and text.startswith("AT20 ") and "4111 1111" not in text and luhn(text[5:])


def test_dates_read_month_first_do_not_meet(spark):
    days = [f"{month:02}/{day}/{year}" for year in (1999, 2000) for month in range(1, 13) for day in range(13, 29)]
    days += [f"{day:02}/{month:02}/{year}" for year in (1999, 2000) for month in range(1, 13) for day in range(1, 29)]
    assert len({text for text, _ in replaced(spark, days)}) == len(days)


def test_neighbours_do_not_hide_each_other(spark):
    text = "5 4111111111111111 5500005555555559 +1 (826) 555-4081 190.137.223.204"
    [(new, n)] = replaced(spark, [text])
    assert n == 4 and not any(part in new for part in text.split()[1:3] + ["555-4081", "190.137.223.204"])


def test_permutation_has_no_collision(spark):
    frame = spark.range(10_000).select(F.lpad(F.col("id").cast("string"), 4, "0").alias("d"))
    moved = frame.select(pseudonyms.permute_digits(F.col("d"), F.lit("k"), "test").alias("m"))
    assert moved.distinct().count() == 10_000 and moved.where("length(m) <> 4").count() == 0
    other = frame.select((pseudonyms.permute_digits(F.col("d"), F.lit("k"), "test") == pseudonyms.permute_digits(F.col("d"), F.lit("l"), "test")).alias("same"))
    assert other.where("same").count() < 20


def test_odd_rows(odd_docs, no_docs):
    same = pseudonyms.pseudonymise_documents(odd_docs, "k")
    assert same.columns == odd_docs.columns and same.collect() == odd_docs.collect()
    assert pseudonyms.pseudonymise_documents(no_docs, "k").count() == 0
