"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000

# Event type to the label stored in the event log.
EVENT_LABELS = {
    "bet": "BET",
    "card_dealt": "CARD",
    "action": "ACTION",
    "outcome": "OUTCOME",
    "round_start": "ROUND START",
    "round_end": "ROUND END",
    "seat": "WONGED IN",
    "unseat": "WONGED OUT",
}

# Card suit to the symbol printed in summaries.
SUIT_SYMBOLS = {"CLUBS": "♣", "DIAMONDS": "♦", "HEARTS": "♥", "SPADES": "♠"}

# Card rank to its blackjack value; an ace counts 1 here and may add 10.
RANK_VALUES = {
    "ACE": 1, "TWO": 2, "THREE": 3, "FOUR": 4, "FIVE": 5, "SIX": 6,
    "SEVEN": 7, "EIGHT": 8, "NINE": 9, "TEN": 10, "JACK": 10, "QUEEN": 10,
    "KING": 10,
}

# High-low count tags: low cards +1, middle cards 0, tens and aces -1.
HILO_TAGS = {
    "TWO": 1, "THREE": 1, "FOUR": 1, "FIVE": 1, "SIX": 1,
    "SEVEN": 0, "EIGHT": 0, "NINE": 0,
    "TEN": -1, "JACK": -1, "QUEEN": -1, "KING": -1, "ACE": -1,
}


def _literal_map(mapping: dict) -> Column:
    items = []
    for key, value in mapping.items():
        items += [F.lit(key), F.lit(value)]
    return F.create_map(*items)


def lookup(mapping: dict, key: Column) -> Column:
    """Value of ``key`` in a small literal map, NULL when absent."""
    return F.try_element_at(_literal_map(mapping), key)


def card_value(rank: Column) -> Column:
    return lookup(RANK_VALUES, rank).cast("int")


def hilo_tag(rank: Column) -> Column:
    return lookup(HILO_TAGS, rank).cast("int")


def event_label(event_type: Column) -> Column:
    """Stored event label; unknown types are upper-cased."""
    return F.coalesce(lookup(EVENT_LABELS, event_type), F.upper(event_type))


def event_time_seconds(ts_micros: Column) -> Column:
    """Epoch microseconds cut down to whole seconds, as a UTC timestamp."""
    return F.timestamp_micros(ts_micros - F.pmod(ts_micros, F.lit(MICROS_PER_SECOND)))


def event_time_micros(ts_micros: Column) -> Column:
    """Epoch microseconds as a UTC timestamp keeping the microseconds."""
    return F.timestamp_micros(ts_micros)


def to_timestamp_utc(value) -> Column:
    """A literal timestamp from a ``datetime`` or ISO text, read as UTC.

    It is built from epoch microseconds, so it does not depend on the
    session time zone.
    """
    if not isinstance(value, _dt.datetime):
        value = _dt.datetime.fromisoformat(str(value))
    if value.tzinfo is None:
        value = value.replace(tzinfo=_dt.timezone.utc)
    epoch = _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)
    micros = (value - epoch) // _dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def stored_decimal(value: Column, precision: int, scale: int) -> Column:
    """Round half away from zero to ``scale`` digits and store as a decimal.

    The double is first fixed at nine decimals so that a value such as 0.575
    rounds up, as it reads, rather than by its binary expansion.
    """
    return F.round(value.cast("decimal(28,9)"), scale).cast(f"decimal({precision},{scale})")


def _nan_text(value: Column, text: Column) -> Column:
    return F.when(F.isnan(value), F.lit("nan")).otherwise(text)


def whole_number_text(value: Column) -> Column:
    """``%.0f`` with ties to even: 2.5 prints 2, -12.5 prints -12."""
    return _nan_text(value, F.format_string("%.0f", F.rint(value)))


def one_decimal_text(value: Column) -> Column:
    """``%.1f`` with ties to even: 1.25 prints 1.2."""
    return _nan_text(value, F.format_string("%.1f", F.bround(value, 1)))


def text_or_missing(value: Column) -> Column:
    """A field printed as text, or ``?`` when it is missing."""
    return F.coalesce(value.cast("string"), F.lit("?"))


def pearson(cov: Column, var_x: Column, var_y: Column) -> Column:
    """Population correlation from population moments; NULL on zero variance."""
    return F.when((var_x > 0) & (var_y > 0), cov / F.sqrt(var_x * var_y))


def is_finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def latest(*fields: str, order: tuple[str, ...] = ("timestamp", "event_id")) -> Column:
    """Aggregate keeping the fields of the newest row by ``order``.

    ``max`` over a struct is a partial aggregate, so a hot key is combined on
    the map side instead of arriving whole in one task.
    """
    return F.max(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in fields]))


def earliest(*fields: str, order: tuple[str, ...] = ("timestamp", "event_id")) -> Column:
    """Aggregate keeping the fields of the oldest row by ``order``."""
    return F.min(F.struct(*[F.col(c) for c in order], *[F.col(c) for c in fields]))
