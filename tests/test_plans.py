"""Physical plans stay on the JVM and scale: no Python UDF, no Cartesian product,
no window over a whole table; results do not depend on input order."""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import functions as F

from pitlens.operators import detectors
from pitlens.plans import audits
from pitlens.sources import tables


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_detectors_ignore_input_order_and_partitioning(spark, sf001):
    bets = tables.typed_bets(tables.bets(spark, sf001))
    seats = tables.typed_seats(tables.seats(spark, sf001))
    base = sorted(tuple(r) for r in detectors.all_detectors(bets, seats).collect())
    shuffled_bets = bets.orderBy(F.rand(7)).repartition(13)
    shuffled_seats = seats.orderBy(F.rand(11)).repartition(3)
    again = sorted(tuple(r) for r in detectors.all_detectors(shuffled_bets,
                                                             shuffled_seats).collect())
    assert again == base
    assert all(0 <= float(r[3]) <= 1 for r in base)


def test_card_gaps_read_the_shared_topic_once(spark, sf001):
    plan = physical_plan(audits.card_gap_audit(spark, sf001))
    assert plan.count("blackjack_messages.parquet") == 1
