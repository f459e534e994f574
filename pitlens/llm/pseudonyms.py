"""Keyed pseudonyms for personal data, in the format of the original value.

Each value found goes through a Feistel network over its own characters or
numbers: digits become digits and letters letters, a valid card number stays
valid and a date a date. Equal values get equal pseudonyms in every document
and different ones different pseudonyms, so records stay linked.
Everything is DataFrame expressions.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"

_HEX = "[0-9A-Fa-f]{1,4}"

#: Values that keep to themselves: a number before them does not run on into them.
_APART = {
    "email": r"[^\s@\"'<>()\[\],;:|=]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "network": rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\d|\.\d)",
    "iso_date": r"(?<![\d-])\d{4}-\d\d-\d\d(?![\d-])",
    "day_date": r"(?<![\d.])\d\d\.\d\d\.\d{4}(?!\d|\.\d)",
    "slash_date": r"(?<![\d/])\d\d/\d\d/\d{4}(?![\d/])",
    "social": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "national_phone": (r"(?:(?<![\d)])\(\d{3}\) ?\d{3}[ .-]\d{4}|(?<![\d.-])\d{3}(?:-\d{3}-|\.\d{3}\.)\d{4})"
                       r"(?!\d|[.-]\d)"),
    "account": r"(?<![A-Za-z0-9])[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "long_network": (rf"(?<![\w:])(?:(?:{_HEX}:){{7}}{_HEX}"
                     rf"|(?=[A-Fa-f]*\d)(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![\w:])"),
    "secret": r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![A-Za-z0-9])",
}
_OTHER = "|".join(_APART.values())

#: Neighbouring numbers long enough to hold a card number.
_CARD_RUN = rf"(?<!\d)\d(?:(?: (?!{_OTHER})|-)?\d){{12,}}+(?!\d)"


def _digits(least: int, most: int) -> str:
    """So many digits with separators, written out because a look-behind needs a greatest length."""
    digit = r"[ .()-]{0,2}\d"
    return digit * least + f"(?:{digit}" * (most - least) + ")?" * (most - least)


#: A phone number that takes no further group: of full length where a country's
#: numbers have one length, else of 12 digits with four at the end, or of 13.
_FULL_PHONE = (rf"\+(?:(?:[17]|44|9[01]){_digits(10, 13)}|(?:3[34]|4[18]){_digits(9, 13)}"
               rf"|{_digits(8, 11)}[ .-]\d{{4}}|{_digits(13, 15)})")
_CARD_START = r"(?:\d{13,19}|(?:\d{4}[ -]){3}\d{4}|\d{4}[ -]\d{6}[ -]\d{4,5})(?!\d)"
#: After nine digits, a space and another value or a decimal, time or fraction end it too.
_PHONE_ENDS = rf"(?<=\+{_digits(9, 15)}) (?:{_OTHER}|{_CARD_START}|\d+[.,:/]\d)"

#: The kinds of value found, in the order they are tried at each place.
PATTERNS = {
    "email": _APART["email"],
    "phone": (r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?"
              rf"(?:(?<!{_FULL_PHONE})(?!{_PHONE_ENDS})[ .-]?\d{{2,4}}){{2,3}}(?!\d)"),
    **_APART,
    "card": _CARD_RUN,
}
ANY_VALUE = "|".join(PATTERNS.values())

#: An even number of rounds leaves both halves where they were.
ROUNDS = 8

#: The DATE_BASE x DATE_BASE days from FIRST_DAY on are permuted among themselves.
FIRST_DAY, DATE_BASE = "1900-01-01", 270


def _rounds(left: Column, right: Column, mix: Callable[[Column, Column, Column], Column]) -> Column:
    """``left, right`` after all rounds; each adds to one half what ``mix`` draws from the other."""
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)),
                       F.struct(left.alias("left"), right.alias("right")),
                       lambda s, i: F.struct(s["right"].alias("left"),
                                             mix(s["left"], s["right"], i).alias("right")))


def _number(digits: Column) -> Column:
    return F.conv(digits, 16, 10).cast("bigint")


def _permuted_number(number: Column, base: int, key: str) -> Column:
    """A keyed permutation of the numbers below ``base * base``."""
    def mix(left: Column, right: Column, i: Column) -> Column:
        drawn = F.sha2(F.concat_ws("|", F.lit(key), F.lit(base), i, right), 256)
        return (left + _number(F.substring(drawn, 1, 12))) % base

    halves = _rounds(F.floor(number / base), (number % base).cast("bigint"), mix)
    return halves["left"] * base + halves["right"]


def _permuted_text(text: Column, key: str, letters: int = 26) -> Column:
    """A keyed permutation of the texts with digits and letters in the same places.

    ``letters`` is 6 for hexadecimal digits. Other characters stay.
    """
    def moved(char: Column, step: Column) -> Column:
        def within(first: str, size: int) -> Column:
            return F.char(F.lit(ord(first)) + (F.ascii(char) - ord(first) + step) % size)

        return (F.when(char.between("0", "9"), within("0", 10))
                .when(char.between("a", chr(96 + letters)), within("a", letters))
                .when(char.between("A", chr(64 + letters)), within("A", letters)).otherwise(char))

    def mix(left: Column, right: Column, i: Column) -> Column:
        drawn = F.sha2(F.concat_ws("|", F.lit(key), F.lit(letters), i, right), 512)
        shifted = F.transform(F.array(drawn), lambda d: F.array_join(F.transform(
            F.sequence(F.lit(1), F.length(left)),
            lambda j: moved(F.substr(left, j, F.lit(1)),
                            _number(F.substr(d, (j - 1) % 32 * 4 + 1, F.lit(4))))), ""))
        return shifted[0]

    half = F.floor(F.length(text) / 2).cast("int")
    halves = _rounds(F.substr(text, F.lit(1), half), F.substr(text, half + 1), mix)
    return F.concat(halves["left"], halves["right"])


def _check_digit(payload: Column) -> Column:
    """The last digit that makes a card number of these leading digits valid (Luhn)."""
    digits = F.reverse(F.regexp_replace(payload, "[^0-9]", ""))

    def add(total: Column, i: Column) -> Column:
        digit = F.ascii(F.substr(digits, i, F.lit(1))) - 48
        return total + F.when(i % 2 == 0, digit).when(digit > 4, digit * 2 - 9).otherwise(digit * 2)

    total = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)
    return (10 - total % 10) % 10


#: How card numbers are written, and the first digits and lengths that issuers use.
_CARD_FORM = r"^(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{4,5})$"
_CARD_ISSUED = (r"^(?:4(?:\d{12}|\d{15}|\d{18})|(?:5[1-5]|2[2-7])\d{14}|3[47]\d{13}|3[0-35689]\d{12,16}"
                r"|(?:5[06-9]|6)\d{12,18})$")


def _card(value: Column, key: str) -> Column:
    """A valid card number becomes another valid one."""
    payload = F.substr(value, F.lit(1), F.length(value) - 1)
    return F.transform(F.array(_permuted_text(payload, key)),
                       lambda new: F.concat(new, _check_digit(new).cast("string")))[0]


def _cards(run: Column, key: str) -> Column:
    """Neighbouring numbers with the valid card numbers among them replaced.

    A card number is made of whole groups of digits, so an expiry date or a
    security code beside it stays apart. Where valid ones overlap, the one
    written and issued like a card counts. One with a wrong check digit is no
    card and stays.
    """
    def candidate(groups: Column, first: Column, last: Column) -> Column:
        text = F.rtrim(F.array_join(F.slice(groups, first, last - first + 1), ""), F.lit(" -"))

        def ranked(text: Column) -> Column:
            digits = F.translate(text, " -", "")
            form, issued = F.regexp_like(text, F.lit(_CARD_FORM)), F.regexp_like(digits, F.lit(_CARD_ISSUED))
            rank = F.when(~F.length(digits).between(13, 19), None).when(form & issued, 0).when(
                form | issued, 1).when(text == run, 2)
            return F.struct(rank.alias("rank"), first.alias("first"), last.alias("last"), text.alias("text"))

        return F.transform(F.array(text), ranked)[0]

    def valid(card: Column) -> Column:
        text = card["text"]
        return card["rank"].isNotNull() & (
            _check_digit(F.substr(text, F.lit(1), F.length(text) - 1)) == F.ascii(F.right(text, F.lit(1))) - 48)

    def chosen(groups: Column) -> Column:
        found = F.flatten(F.transform(F.sequence(F.lit(1), F.size(groups)), lambda i: F.filter(F.transform(
            F.sequence(i, F.least(i + 18, F.size(groups))), lambda j: candidate(groups, i, j)), valid)))
        return F.transform(F.array(F.array_sort(found)), lambda cards: F.aggregate(
            cards, F.slice(cards, 1, 0), lambda kept, card: F.when(
                F.exists(kept, lambda k: (k["first"] <= card["last"]) & (card["first"] <= k["last"])), kept)
            .otherwise(F.concat(kept, F.array(card)))))[0]

    def replaced(groups: Column, cards: Column) -> Column:
        def piece(group: Column, i: Column) -> Column:
            card = F.get(F.filter(cards, lambda c: (i + 1).between(c["first"], c["last"])), F.lit(0))
            return F.transform(F.array(card), lambda c: F.when(c.isNull(), group).when(
                c["last"] == i + 1, F.concat(_card(c["text"], key), F.regexp_extract(group, "[ -]?$", 0)))
                .otherwise(""))[0]

        return F.array_join(F.transform(groups, piece), "")

    return F.transform(F.array(F.regexp_extract_all(run, F.lit(r"\d+[ -]?"), 0)), lambda groups: F.transform(
        F.array(chosen(groups)), lambda cards: replaced(groups, cards))[0])[0]


def _network(value: Column, key: str) -> Column:
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("bigint"),
                         lambda total, octet: total * 256 + octet.cast("bigint"))
    return F.transform(F.array(_permuted_number(number, 65536, key)), lambda n: F.concat_ws(
        ".", *[F.shiftright(n, shift).bitwiseAND(255) for shift in (24, 16, 8, 0)]))[0]


def _date(value: Column, form: str, key: str) -> Column:
    """Dates outside the permuted days, and what is no date, stay."""
    number = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))
    moved = F.date_add(F.lit(FIRST_DAY).cast("date"), _permuted_number(number, DATE_BASE, key).cast("int"))
    return F.when(number.between(0, DATE_BASE ** 2 - 1), F.date_format(moved, form)).otherwise(value)


def _slash_date(value: Column, key: str) -> Column:
    """Month first where that is a date, else day first.

    A date that can only be read day first is moved on until the new one is such a date too, so the
    two readings never give the same pseudonym.
    """
    def on(date: Column, _: Column) -> Column:
        return F.when(F.substring(date, 1, 2) > "12", date).otherwise(_date(date, "dd/MM/yyyy", key))

    # Two days in five can be read both ways: 60 more steps leave one in 10 ** 24 of them.
    day_first = F.aggregate(F.sequence(F.lit(1), F.lit(60)), _date(value, "dd/MM/yyyy", key), on)
    return F.when(F.substring(value, 1, 2) > "12", day_first).otherwise(_date(value, "MM/dd/yyyy", key))


def _account_remainder(head: Column, body: Column) -> Column:
    """The remainder by 97 of an account number (IBAN) with its first four characters moved behind the rest."""
    def add(total: Column, char: Column) -> Column:
        digit = char.between("0", "9")
        return (total * F.when(digit, 10).otherwise(100) + F.ascii(char) - F.when(digit, 48).otherwise(55)) % 97

    return F.aggregate(F.split(F.concat(F.translate(body, " ", ""), head), ""), F.lit(0), add)


def _account(value: Column, key: str) -> Column:
    """A valid account number becomes another valid one of the same country.

    Up to two words in capitals behind it, such as a currency, stay. What is not valid stays.
    """
    def renewed(text: Column) -> Column:
        country, body = F.substring(text, 1, 2), F.substr(text, F.lit(5))
        new = F.transform(F.array(_permuted_text(body, key)), lambda b: F.concat(
            country, F.lpad((98 - _account_remainder(F.concat(country, F.lit("00")), b)).cast("string"), 2, "0"), b))[0]
        return F.when(_account_remainder(F.substring(text, 1, 4), body) == 1,
                      F.concat(new, F.substr(value, F.length(text) + 1)))

    shorter = [F.regexp_replace(value, f"(?: [A-Z0-9]+){{{words}}}$", "") for words in (1, 2)]
    found = F.filter(F.transform(F.array(value, *shorter), renewed), lambda new: new.isNotNull())
    return F.coalesce(F.get(found, F.lit(0)), value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that matches one of the patterns.

    An email keeps its domain, a phone number its country code.
    """
    def split_at(pattern: str, keep_head: bool) -> Column:
        head = F.regexp_extract(value, pattern, 1)
        tail = F.substr(value, F.length(head) + 1)
        return (F.concat(head, _permuted_text(tail, key)) if keep_head
                else F.concat(_permuted_text(head, key), tail))

    ways = {
        "email": split_at("^([^@]*)@", False), "phone": split_at(r"^(\+\d{1,3}?(?=\D|\d{10}$)|\+)", True),
        "network": _network(value, key), "iso_date": _date(value, "yyyy-MM-dd", key),
        "day_date": _date(value, "dd.MM.yyyy", key), "social": _permuted_text(value, key),
        "secret": _permuted_text(value, key, letters=6), "slash_date": _slash_date(value, key),
        "national_phone": _permuted_text(value, key), "account": _account(value, key),
        "long_network": _permuted_text(value, key, letters=6),
    }
    chosen = F
    for kind, way in ways.items():
        chosen = chosen.when(F.regexp_like(value, F.lit(f"^(?:{PATTERNS[kind]})$")), way)
    return chosen.otherwise(_cards(value, key))


def session_key(spark: SparkSession) -> str:
    """The secret in the session's ``spark.pitlens.pseudonymKey``, or one drawn for this call only.

    Set it, on every run alike, to keep pseudonyms linked between tables.
    """
    return spark.conf.get("spark.pitlens.pseudonymKey", None) or secrets.token_hex(32)


def with_pseudonyms(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every value found in ``text`` replaced; other columns stay.

    ``key`` is the secret that the pseudonyms depend on: keep it, and use the
    same one for tables that are to stay linked. A NULL text stays NULL.
    """
    text, found = F.col("text"), F.regexp_extract_all("text", F.lit(ANY_VALUE), 0)
    pieces = F.zip_with(F.split(text, ANY_VALUE), F.transform(found, lambda v: pseudonym(v, key)),
                        lambda between, value: F.concat(between, F.coalesce(value, F.lit(""))))
    # Most texts have neither a digit nor an @ and need no closer look.
    return docs.withColumn("text", F.when(
        text.rlike("[0-9@]") & text.rlike(ANY_VALUE), F.array_join(pieces, "")).otherwise(text))
