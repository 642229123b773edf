"""Replace personal data in texts by keyed pseudonyms of the same format.

Candidates are found by pattern and then validated (card numbers and IBANs by their
check digits, addresses and dates by their ranges), so that other numbers stay. A valid
number or date is permuted within its format by a Feistel network under a secret
key: equal values get equal pseudonyms in every document, different values get
different ones, and nothing tells the original without the key. Everything is a
DataFrame expression.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# Dates from 1900-01-01 to 2099-12-31: 73,049 days, which is 17 * 4,297.
FIRST_DATE, DATE_SIDES = "1900-01-01", (17, 4_297)


# Countries by the length of their IBANs.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC",
    32: "LC", 33: "RU",
}
IBAN = r"\b(?=[A-Z]{2}\d{2})(?:" + "|".join(
    rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]{{4}}){{{length // 4 - 1}}}" + (rf" ?[A-Z0-9]{{{length % 4}}}" if length % 4 else "")
    for length, countries in IBAN_LENGTHS.items()) + r")(?![A-Za-z0-9])"
CARD = r"(?<![\d.])(?:\d{13,19}|(?:\d{4}[ -]){3}\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"


@dataclass(frozen=True)
class Kind:
    """A kind of personal data: its pattern, and the pseudonym of a match, null for an invalid one."""
    name: str
    pattern: str
    pseudonym: Callable[[Column, Column], Column]


def _keyed(key: Column, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", key, *[p.cast("string") for p in parts]), 256)


def _number(hex_digits: Column) -> Column:
    """The first 60 bits of a digest as a number."""
    return F.conv(F.substring(hex_digits, 1, 15), 16, 10).cast("long")


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: Column, kind: str) -> Column:
    """A keyed permutation of the pairs below (``left_size``, ``right_size``), as a struct ``left``, ``right``.

    Each round shifts one side by a digest of the other, which can be undone with
    the key, so no two pairs meet.
    """
    pair = lambda a, b: F.struct(a.cast("long").alias("left"), b.cast("long").alias("right"))
    shift = lambda side, i: _number(_keyed(key, F.lit(kind), left_size, right_size, i, side))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)), pair(left, right),
        lambda s, i: F.when(i % 2 == 1, pair((s["left"] + shift(s["right"], i)) % left_size, s["right"]))
        .otherwise(pair(s["left"], (s["right"] + shift(s["left"], i)) % right_size)))


def _with(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` evaluated once."""
    return F.transform(F.array(value), body)[0]


def permute_digits(digits: Column, key: Column, kind: str) -> Column:
    """A string of 2 to 34 digits mapped to another of the same length."""
    half = (F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    moved = feistel(F.left(digits, half).cast("long"), F.right(digits, rest).cast("long"), power(half), power(rest), key, kind)
    return _with(moved, lambda m: F.concat(F.lpad(m["left"].cast("string"), half, "0"), F.lpad(m["right"].cast("string"), rest, "0")))


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _in_format(text: Column, digits: Column) -> Column:
    """``text`` with its digits replaced by ``digits``, in order."""
    return F.aggregate(
        F.split(text, ""), F.struct(F.lit("").alias("out"), F.lit(1).alias("next")),
        lambda s, c: F.when(c.between("0", "9"), F.struct(F.concat(s["out"], F.substring(digits, s["next"], F.lit(1))).alias("out"),
                                                          (s["next"] + 1).alias("next")))
        .otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["next"].alias("next"))), lambda s: s["out"])


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Sum of the digits, from the right, every second one doubled; ``doubled`` is 0 to start with the last."""
    value = lambda c, i: F.when(i % 2 == doubled, c.cast("int") * 2).otherwise(c.cast("int"))
    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), value), F.lit(0),
                       lambda total, v: total + F.when(v > 9, v - 9).otherwise(v))


def _card(match: Column, key: Column) -> Column:
    """All digits but the last are permuted, and the check digit is computed anew."""
    def pseudonym(digits: Column) -> Column:
        payload = permute_digits(F.left(digits, F.length(digits) - 1), key, "card")
        checked = _with(payload, lambda p: F.concat(p, ((10 - _luhn_sum(p, 0) % 10) % 10).cast("string")))
        return F.when(_luhn_sum(digits, 1) % 10 == 0, _in_format(match, checked))
    return _with(_digits(match), pseudonym)


def _iban_rest(account: Column, country: Column, check: Column) -> Column:
    """An IBAN without blanks as a number, letters counting from 10, modulo 97."""
    return F.aggregate(F.split(F.concat(account, country, check), ""), F.lit(0), lambda rest, c: F.when(
        c.between("0", "9"), (rest * 10 + c.cast("int")) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97))


def _iban(match: Column, key: Column) -> Column:
    """Country and letters stay, the account's digits are permuted, and the check digits are computed anew."""
    def pseudonym(iban: Column) -> Column:
        country, account = F.left(iban, F.lit(2)), F.substring(iban, 5, 30)
        def checked(digits: Column) -> Column:
            check = 98 - _iban_rest(_in_format(account, digits), country, F.lit("00"))
            return _in_format(match, F.concat(F.lpad(check.cast("string"), 2, "0"), digits))
        valid = (_iban_rest(account, country, F.substring(iban, 3, 2)) == 1) & (F.length(_digits(account)) > 1)
        after = F.ltrim(F.substring(match, F.lit(5), F.length(match)))  # another word may stand before a card number
        return (F.when(valid, _with(permute_digits(_digits(account), key, "iban"), checked))
                .when(after.rlike(f"^{CARD}$"), F.concat(F.left(match, F.length(match) - F.length(after)), _card(after, key))))
    return _with(F.replace(match, F.lit(" "), F.lit("")), pseudonym)


def _phone(match: Column, key: Column) -> Column:
    """The country code stays."""
    code = F.regexp_extract(match, r"^\+\d{1,3}(?=[^\d])|^\+\d|^1(?=[ .-])", 0)
    rest = F.substring(match, F.length(code) + 1, F.length(match))
    return F.concat(code, _in_format(rest, permute_digits(_digits(rest), key, "phone")))


def _social_security(match: Column, key: Column) -> Column:
    """Area 000, 666 and 900 on, group 00 and serial 0000 are never issued."""
    issued = ~match.rlike("^(000|666|9)|-00-|-0000$")
    return F.when(issued, _in_format(match, permute_digits(_digits(match), key, "ssn")))


def _address(match: Column, key: Column) -> Column:
    """Four numbers up to 255, permuted as one number of 32 bits."""
    def pseudonym(parts: Column) -> Column:
        side = lambda i: parts[i].cast("long") * 256 + parts[i + 1].cast("long")
        moved = feistel(side(0), side(2), F.lit(65_536), F.lit(65_536), key, "address")
        octet = lambda v: (F.floor(v / 256).cast("string"), (v % 256).cast("string"))
        named = _with(moved, lambda m: F.concat_ws(".", *octet(m["left"]), *octet(m["right"])))
        return F.when(F.forall(parts, lambda p: p.cast("int") < 256), named)
    return _with(F.split(match, r"\."), pseudonym)


def _moved_day(day: Column, key: Column) -> Column:
    """Another day, both counted from the first date."""
    small, large = DATE_SIDES
    return _with(feistel(F.floor(day / large), day % large, F.lit(small), F.lit(large), key, "date"), lambda m: m["left"] * large + m["right"])


def _date_of(day: Column) -> Column:
    return F.date_add(F.lit(FIRST_DATE).cast("date"), day.cast("int"))


def _day_of(match: Column, layout: str) -> Column:
    """The day that a text names, null outside the known dates."""
    day = F.date_diff(F.try_to_date(match, layout), F.lit(FIRST_DATE).cast("date")).cast("long")
    return F.when(day.between(0, DATE_SIDES[0] * DATE_SIDES[1] - 1), day)


def _date(match: Column, key: Column) -> Column:
    return _with(_day_of(match, "yyyy-MM-dd"), lambda d: F.when(d.isNotNull(), F.date_format(_date_of(_moved_day(d, key)), "yyyy-MM-dd")))


def _written_date(mark: str) -> Callable[[Column, Column], Column]:
    """Dates are read day first, or month first where only that gives a date.

    Those read month first are moved on until the day is above 12 again, so their
    pseudonyms read the same way and meet no others.
    """
    def pseudonym(match: Column, key: Column) -> Column:
        def written(day: Column, first: str, second: str) -> Column:
            layout = lambda n: mark.join((first * n, second * n, "yyyy"))
            return F.when(match.rlike(r"^\d\d\D\d\d\D"), F.date_format(_date_of(day), layout(2))).otherwise(F.date_format(_date_of(day), layout(1)))
        def month_first(day: Column) -> Column:
            return F.aggregate(F.sequence(F.lit(1), F.lit(64)), _moved_day(day, key),
                               lambda d, _: F.when(F.dayofmonth(_date_of(d)) > 12, d).otherwise(_moved_day(d, key)))
        return F.coalesce(
            _with(_day_of(match, f"d{mark}M{mark}yyyy"), lambda d: F.when(d.isNotNull(), _with(_moved_day(d, key), lambda m: written(m, "d", "M")))),
            _with(_day_of(match, f"M{mark}d{mark}yyyy"), lambda d: F.when(d.isNotNull(), _with(month_first(d), lambda m: written(m, "M", "d")))))
    return pseudonym


def _mail(match: Column, key: Column) -> Column:
    """A name and a domain that nobody owns; letter case does not tell addresses apart."""
    return _with(_keyed(key, F.lit("mail"), F.lower(match)), lambda d: F.concat(F.lit("u"), F.left(d, F.lit(16)), F.lit("@mail.invalid")))


def _secret(match: Column, key: Column) -> Column:
    """Another run of hexadecimal digits of the same length."""
    digest = lambda n: _keyed(key, F.lit("secret"), F.lit(n), F.lower(match))
    return F.left(F.concat(digest(1), digest(2)), F.least(F.length(match), F.lit(128)))


# In the order in which they are tried at a position.
KINDS = (
    Kind("mail", r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}", _mail),
    Kind("secret", r"\b(?=[A-Fa-f0-9]{0,127}[A-Fa-f])(?=[A-Fa-f0-9]{0,127}[0-9])[A-Fa-f0-9]{32,128}\b", _secret),
    Kind("phone", r"(?:(?:\+\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?|\+\d{1,3}[ .-]?\d{3}[ .-]?)\d{3}[ .-]?\d{4}(?!\d)"
                  r"|\+\d{2,3}(?:[ -]\d{2,4}){3}(?!\d)", _phone),
    Kind("phone without country code", r"(?<!\d)(?<!\d[.-])(?:1[ .-])?\d{3}[ .-]\d{3}[ .-]\d{4}(?![.-]?\d)", _phone),
    Kind("iban", IBAN, _iban),
    Kind("address", r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)", _address),
    Kind("date", r"(?<![\d-])\d{4}-\d{2}-\d{2}(?![\d-])", _date),
    Kind("date with slashes", r"(?<![\d/])\d{1,2}/\d{1,2}/\d{4}(?![\d/])", _written_date("/")),
    Kind("date with dots", r"(?<![\d.])\d{1,2}\.\d{1,2}\.\d{4}(?!\.?\d)", _written_date(".")),
    Kind("social security number", r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])", _social_security),
    Kind("card", CARD, _card),
)


def pseudonymise(text: Column, key: str | Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """A struct: ``text`` with its personal data replaced, and ``n_replaced``.

    A null text stays null with 0 replaced. Text outside valid matches is unchanged,
    white space and invalid numbers included.
    """
    key = F.lit(key) if isinstance(key, str) else key
    anywhere = "|".join(f"(?:{k.pattern})" for k in kinds)

    def pseudonym(match: Column) -> Column:
        chain = F
        for kind in kinds:
            chain = chain.when(match.rlike(f"^(?:{kind.pattern})$"), kind.pseudonym(match, key))
        return chain.otherwise(None)

    def replaced(matches: Column) -> Column:
        new = F.transform(matches, pseudonym)
        between = F.split(text, anywhere, -1)
        return _with(new, lambda n: F.struct(
            F.array_join(F.zip_with(between, F.zip_with(n, matches, lambda a, m: F.coalesce(a, m)),
                                    lambda b, m: F.concat(b, F.coalesce(m, F.lit("")))), "").alias("text"),
            F.size(F.filter(n, F.isnotnull)).cast("long").alias("n_replaced")))

    unchanged = F.struct(text.alias("text"), F.lit(0).cast("long").alias("n_replaced"))
    return F.when(text.rlike("[0-9@]"), _with(F.regexp_extract_all(text, F.lit(anywhere), F.lit(0)),
                                              lambda m: F.when(F.size(m) > 0, replaced(m)).otherwise(unchanged))).otherwise(unchanged)


def pseudonymise_documents(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_chars``, where there is one, counted anew."""
    changed = "changed"
    while changed in docs.columns:
        changed += "_"
    frame = docs.withColumn(changed, pseudonymise(F.col("text"), key)).withColumn("text", F.col(changed)["text"])
    if "n_chars" in docs.columns:
        frame = frame.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return frame.select(docs.columns)
