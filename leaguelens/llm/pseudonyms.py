"""Pseudonyms for personal data that keep its format.

Numbers are checked first (card numbers by their check digit, addresses and
dates by their range) and then permuted within their format by a keyed Feistel
network.  The permutation is one to one, so equal values stay equal across
documents and different ones stay different.  Mail addresses and secrets, which
have no fixed format, become keyed tags.  Everything is a column expression.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Parts of a host name are read one character at a time: Java's matcher calls itself for every
# repeat of a group that varies in length, and a long row of parts would exhaust the stack.
HOST_PART = r"[A-Za-z0-9-]{1,63}+\."
EMAIL = rf"(?<![\w.%+-])[\w.%+-]{{1,64}}@(?={HOST_PART})(?:(?!\.(?!{HOST_PART}))[A-Za-z0-9.-])+\.[A-Za-z]{{2,24}}"
SECRET_NAME = r"(?i:(?:password|passwd|pwd|secret|token|api[_-]?key|access[_-]?key)[\"']?\s{0,3}[=:]\s{0,3})"
ACCESS_KEY = r"AKIA[0-9A-Z]{16}(?![0-9A-Za-z])"
# What prose after a colon and a blank does not hold: a digit, a mark of code or a capital inside a word.
NOT_PROSE = r"(?=\S*?(?:[\d_@#$%^&*+=~|\\<>{}]|[a-z][A-Z]|!\w))"
# A quoted value ends at its closing quote, another one at white space, less the
# brackets, quotes and stops that close the text around it.
SECRET = (
    rf"(?<![A-Za-z]){SECRET_NAME}(?:\"(?:[^\"\\]|\\[\s\S]){{6,}}+(?=\")|'(?:[^'\\]|\\[\s\S]){{6,}}+(?=')|(?:(?<!:\s{{1,3}})|(?=[\"'])|{NOT_PROSE})[\"']?[^\s\"']\S{{5,}}?(?=[\"')\]}}>.,;]{{0,4}}+(?:\s|$)))"
    rf"|(?<![A-Za-z0-9]){ACCESS_KEY}")
IP = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\w]|\.\d)"
DATE = (
    r"(?<![\w/-])(?<!\d\.)(?:(?:19|20)\d\d-[01]\d-[0-3]\d|[0-3]?\d/[0-3]?\d/(?:19|20)\d\d|[0-3]?\d\.[01]?\d\.(?:19|20)\d\d)(?![\w/-]|\.\d)")
# An international number goes on over blanks until another kind of number begins.
PHONE = (
    r"(?<![\w+])(?:\+1[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
    rf"|(?<!\w)\+\d(?:[ ./()-]{{0,2}}(?!(?<= )(?:{IP}|{DATE}|\d{{4}}[ -]\d{{4}}[ -]\d{{4}}|\d{{4}}[ -]\d{{6}}[ -]|\d{{13}}))\d){{7,14}}(?!\w)")
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
CARD = r"(?<![\w.-])\d(?:[ -]?\d){12,18}(?![\w-])"
# Digit groups of printed card numbers, longest first, the issuers' first digits, and
# what may stand around a number that has other numbers next to it.
CARD_GROUPS = ((4, 4, 4, 4, 3), (6, 13), (19,), (18,), (17,), (4, 4, 4, 4), (16,), (4, 6, 5), (15,), (4, 6, 4), (14,), (4, 4, 5), (4, 3, 3, 3), (13,))
ISSUER, BEFORE_CARD, AFTER_CARD = r"(?=[3-6]|2[2-7]|81|9792)", r"(?<!\w)(?<!\d\.)(?<![A-Za-z_]-)", r"(?!\w|-[A-Za-z_])"
ANY = "|".join((EMAIL, SECRET, IP, DATE, SOCIAL, PHONE))

ROUNDS = 8
# Days from 1900-01-01 to 2099-12-31, and their two factors.
FIRST_DAY, DAY_FACTORS = "1900-01-01", (17, 4297)


def _keyed(key: str | Column, kind: str, *parts: Column) -> Column:
    """A hexadecimal digest of ``parts`` that only the holder of ``key`` can compute."""
    inner = F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), *[p.cast("string") for p in parts]), 256)
    return F.sha2(F.concat(F.lit(key), F.lit("|"), inner), 256)


def permute(key: str | Column, kind: str, left: Column, right: Column, left_size: Column, right_size: Column) -> Column:
    """``(l, r)``: the pair permuted among all pairs with ``l < left_size`` and ``r < right_size``."""

    def step(state: Column, i: Column) -> Column:
        def moved(own: str, other: str, size: Column) -> Column:
            shift = F.conv(F.substring(_keyed(key, kind, i, state[other]), 1, 15), 16, 10).cast("long")
            return F.pmod(state[own] + shift, size)

        return F.when(i % 2 == 0, F.struct(moved("l", "r", left_size).alias("l"), state["r"].alias("r"))).otherwise(
            F.struct(state["l"].alias("l"), moved("r", "l", right_size).alias("r")))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def permute_digits(key: str | Column, kind: str, digits: Column) -> Column:
    """A string of 2 to 36 digits permuted among all strings of its length."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    pair = permute(key, kind, F.substr(digits, F.lit(1), half), F.substr(digits, half + 1), power(half), power(size - half))
    # The pair stands in a one-element array, so it is computed once.
    return F.transform(F.array(pair), lambda p: F.concat(F.lpad(p["l"].cast("string"), half, "0"), F.lpad(p["r"].cast("string"), size - half, "0")))[0]


def _check_sum(digits: Column, from_right: int) -> Column:
    """Luhn sum of a digit string whose last digit has place ``from_right``, counted from the right."""

    def value(i: Column) -> Column:
        digit = F.substr(digits, i, F.lit(1)).cast("int")
        twice = (F.length(digits) - i + from_right) % 2 == 1
        return F.when(twice, digit * 2 - F.when(digit > 4, 9).otherwise(0)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + value(i))


def _refill(pattern: Column, digits: Column) -> Column:
    """``pattern`` with its digits replaced, in order, by ``digits``."""
    def step(state: Column, c: Column) -> Column:
        is_digit = c.between("0", "9")
        return F.struct(
            F.concat(state["text"], F.when(is_digit, F.substr(digits, state["i"], F.lit(1))).otherwise(c)).alias("text"),
            (state["i"] + is_digit.cast("int")).alias("i"))

    return F.aggregate(F.split(pattern, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("i")), step, lambda s: s["text"])


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _card(key: str | Column, card: Column) -> Column:
    digits = _digits(card)
    body = permute_digits(key, "card", F.substr(digits, F.lit(1), F.length(digits) - 1))
    whole = F.transform(F.array(body), lambda b: F.concat(b, F.pmod(-_check_sum(b, 1), F.lit(10)).cast("string")))[0]
    return F.transform(F.array(whole), lambda d: _refill(card, d))[0]


def _any_of(cards: Column) -> Column:
    """A pattern for the card numbers in an array, which hold only digits, blanks and hyphens."""
    return F.concat(F.lit(f"{BEFORE_CARD}(?:"), F.array_join(cards, "|"), F.lit(f"){AFTER_CARD}"))


def card_numbers(text: Column) -> Column:
    """The distinct card numbers in ``text`` whose check digit is right.

    Numbers in a card's usual groups are found inside longer rows of numbers
    too; other groupings count only where they stand alone.
    """
    right = lambda found: F.filter(found, lambda c: _check_sum(_digits(c), 0) % 10 == 0)
    # A lookahead takes no text, so every group of digits is tried as the first.
    usual = [F.regexp_extract_all(text, F.lit(BEFORE_CARD + ISSUER + "(?=(" + "[ -]".join(f"\\d{{{n}}}" for n in groups) + ")" + AFTER_CARD + ")"), F.lit(1))
             for groups in CARD_GROUPS]

    def with_others(cards: Column) -> Column:
        rest = F.when(F.size(cards) > 0, F.regexp_replace(text, _any_of(cards), F.lit("_"))).otherwise(text)
        return F.concat(cards, right(F.regexp_extract_all(rest, F.lit(CARD), F.lit(0))))

    found = F.transform(F.array(right(F.array_distinct(F.concat(*usual)))), with_others)[0]
    return F.when(text.rlike(r"\d(?:[ -]?\d){12}"), F.array_distinct(found)).otherwise(F.array().cast("array<string>"))


def _phone(key: str | Column, phone: Column) -> Column:
    country = F.regexp_extract(phone, r"^\+\d{1,3}(?=[ .(-])", 0)
    local = F.substr(phone, F.length(country) + 1)
    return F.concat(country, F.transform(F.array(permute_digits(key, "phone", _digits(local))), lambda d: _refill(local, d))[0])


def _ip(key: str | Column, ip: Column) -> Column:
    part = lambda n: F.split(ip, r"\.")[n].cast("long")
    pair = permute(key, "ip", part(0) * 256 + part(1), part(2) * 256 + part(3), F.lit(65536), F.lit(65536))
    octets = lambda v: [F.shiftright(v, 8).cast("string"), v.bitwiseAND(F.lit(255)).cast("string")]
    return F.transform(F.array(pair), lambda p: F.concat_ws(".", *octets(p["l"]), *octets(p["r"])))[0]


def _date(key: str | Column, date: Column) -> Column:
    a, b = DAY_FACTORS
    first = F.lit(FIRST_DAY).cast("date")

    def moved(day: Column) -> Column:
        pair = permute(key, "date", F.floor(day / b), day % b, F.lit(a), F.lit(b))
        return F.transform(F.array(pair), lambda p: (p["l"] * b + p["r"]).cast("int"))[0]

    def rewritten(style: str, otherwise: Column, late: bool = False) -> Column:
        day = F.datediff(F.try_to_timestamp(date, F.lit(style)), first)
        new = moved(day)
        if late:
            # Month first is only certain after the twelfth, so the new day must be late too:
            # moving on until it is keeps different dates different.
            new = F.aggregate(F.sequence(F.lit(1), F.lit(64)), new, lambda d, _: F.when(F.dayofmonth(F.date_add(first, d)) > 12, d).otherwise(moved(d)))
        return F.when(day.isNotNull(), F.transform(F.array(new), lambda d: F.date_format(F.date_add(first, d), style))[0]).otherwise(otherwise)

    padded = date.rlike(r"^\d\d\D\d\d\D")
    month_first = F.when(padded, rewritten("MM/dd/yyyy", date, late=True)).otherwise(rewritten("M/d/yyyy", date, late=True))
    return (
        F.when(date.contains("-"), rewritten("yyyy-MM-dd", date))
        .when(date.contains("."), F.when(padded, rewritten("dd.MM.yyyy", date)).otherwise(rewritten("d.M.yyyy", date)))
        .when(padded, rewritten("dd/MM/yyyy", month_first)).otherwise(rewritten("d/M/yyyy", month_first)))


def pseudonym(found: Column, key: str | Column) -> Column:
    """What stands for one match of ``ANY`` or one card number; dates out of range are left as they are."""
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    tag = lambda kind, value: F.concat(F.lit(f"<{kind}-"), F.substring(_keyed(key, kind, value), 1, 12), F.lit(">"))
    name = F.regexp_extract(found, rf"^{SECRET_NAME}[\"']?", 0)
    return (
        F.when((name != "") | whole(ACCESS_KEY), F.concat(name, tag("secret", F.substr(found, F.length(name) + 1))))
        .when(found.contains("@"), tag("email", F.lower(found)))
        .when(whole(IP), _ip(key, found))
        .when(whole(DATE), _date(key, found))
        .when(whole(SOCIAL), F.transform(F.array(permute_digits(key, "social", _digits(found))), lambda d: _refill(found, d))[0])
        .when(whole(PHONE), _phone(key, found))
        .otherwise(_card(key, found)))


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every piece of personal data in ``text`` replaced by its pseudonym.

    All rows and columns stay.  Null and empty texts stay as they are.  The same
    ``key`` gives the same pseudonyms in every run; keep it secret, as it links
    pseudonyms to the values they stand for.  It is read from a one-row table, so
    query plans and event logs do not show it.  A password or token that follows a
    colon and a blank without quotes counts only if it has a digit, a mark or a
    capital inside: a plain word there may be ordinary prose.  Other columns may
    have any name; a table without rows gives none.
    """
    held, hidden = f"key_{uuid.uuid4().hex}", docs.sparkSession.sql("SELECT k FROM VALUES (:k) AS t(k)", {"k": key})
    text = F.col("text").cast("string")

    def replaced(pattern: Column) -> Column:
        between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
        return F.array_join(F.zip_with(between, found, lambda b, f: F.concat(b, F.when(f.isNull(), "").otherwise(pseudonym(f, F.col(held))))), "")

    # Only right card numbers are in the pattern, so wrong ones hide nothing that follows them.
    pattern = F.transform(F.array(card_numbers(text)), lambda c: F.when(F.size(c) > 0, F.concat(_any_of(c), F.lit(f"|{ANY}"))).otherwise(ANY))
    new = F.transform(pattern, lambda p: F.when(text.rlike(ANY) | (p != ANY), replaced(p)).otherwise(text))[0]
    return docs.withColumn(held, hidden.scalar()).withColumn("text", F.when(text.rlike("[0-9@=:]"), new).otherwise(text)).drop(held)
