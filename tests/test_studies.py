"""Study jobs against plain SQL, and the drawing of comparators against the rules of eligibility."""

import datetime as dt
from collections import Counter

import pytest

from carelake.operators import studies
from carelake.plans import studies as jobs


def test_episodes(spark):
    def d(day):
        return dt.date(2014, 1, 1) + dt.timedelta(days=day)

    rows = [
        ("p", d(0), d(9), "1"), ("p", d(2), d(3), "1"), ("p", d(9), d(12), "1"),  # a transfer on day 9
        ("p", d(42), None, "1"),  # unknown discharge
        ("p", d(43), d(44), "20"),
        ("q", d(0), d(1), "1"), ("q", d(32), d(33), None), ("q", None, d(40), "1"),
    ]
    stays = spark.createDataFrame(rows, "bene_id string, admsn_dt date, dschrg_dt date, dschrg_dstntn_cd string")
    assert sorted(tuple(r) for r in studies.hospital_episodes(stays).collect()) == [
        ("p", d(0), d(12), 3, False, 30, True),
        ("p", d(42), d(42), 1, False, 1, None),
        ("p", d(43), d(44), 1, True, None, None),
        ("q", d(0), d(1), 1, False, 31, False),
        ("q", d(32), d(33), 1, False, None, False),
    ]


def test_each_eligible_person_is_equally_likely(spark):
    day = dt.date(2014, 5, 3)
    month = day.replace(day=1)
    cases = [(month, "1", 1940, f"case{i}", day, 5, 6 + i) for i in range(4000)]
    healthy = [(month, "1", 1940, f"free{i}", None, 0, i) for i in range(1, 6)]
    pool = spark.createDataFrame(
        cases + healthy, "month date, sex string, birth_year int, bene_id string, index_date date, healthy int, place int"
    )
    drawn = studies.draw_comparators(pool, 7).collect()
    assert set(drawn) == set(studies.draw_comparators(pool, 7).collect()) != set(studies.draw_comparators(pool, 8).collect())
    counts = Counter(r.comparator_id for r in drawn)
    assert len(drawn) == 12000 and set(counts) == {f"free{i}" for i in range(1, 6)}
    assert all(abs(n - 2400) < 200 for n in counts.values()), counts
