"""No real date leaves without a shift, and no pseudonym is made without a secret."""

import datetime as dt

import pytest

from carelake.operators import deid
from carelake.plans import deid as plans


def test_dates_of_a_person_without_a_shift_are_dropped(spark):
    rows = spark.createDataFrame([("a", dt.date(2015, 3, 1)), ("b", dt.date(2015, 3, 1))], "bene_id string, srvc_dt date")
    people = spark.createDataFrame([("a", 1, -1, None), ("b", 2, None, None)],
                                   "bene_id string, bene_id_deid long, date_shift_days int, dob_shift_months int")
    released, _ = deid.deidentify(rows, people)
    assert {r.bene_id: r.srvc_dt for r in released.collect()} == {"1": dt.date(2015, 2, 28), "2": None}


def test_a_missing_secret_stops_the_run(spark, monkeypatch):
    monkeypatch.delenv(plans.SECRET_VARIABLE, raising=False)
    secret = spark.conf.get(plans.SECRET_SETTING)
    spark.conf.unset(plans.SECRET_SETTING)
    try:
        with pytest.raises(ValueError, match="secret"):
            plans.secret_of(spark)
    finally:
        spark.conf.set(plans.SECRET_SETTING, secret)
