import datetime as dt

import pytest
from carelake.plans import linkage as plans
from tests.oracle import assert_same_rows

DIRS = ["sf001", "odd"]

CASES = [
    (plans.site_hash_map, plans.SITE_HASH_MAP_SQL),
    (plans.link_crosswalk, plans.LINK_CROSSWALK_SQL),
    (plans.trusted_links, plans.TRUSTED_LINKS_SQL),
    (plans.rekey_site_patients, plans.REKEY_SITE_PATIENTS_SQL),
    (plans.rekey_site_visits, plans.REKEY_SITE_VISITS_SQL),
    (plans.rekey_site_facts, plans.REKEY_SITE_FACTS_SQL),
]


@pytest.mark.parametrize("which", DIRS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, which, job, sql):
    d = request.getfixturevalue(which)
    assert assert_same_rows(job(spark, d), d, sql) > 0


def _links(spark, rows):
    return spark.createDataFrame(
        rows,
        "patient_num long, xw_bene_id string, bene_id string, bene_id_deid long, cms_date_shift_days int, "
        "cms_dob_shift_months int, pat_match int, sex_match int, dob_match int, bh_date_shift_days int, "
        "bh_dob_date_shift int",
    )


@pytest.mark.parametrize("which", ["sf0001", "odd"])
def test_merged_patients_match_sql(spark, request, which):
    d = request.getfixturevalue(which)
    assert assert_same_rows(plans.merge_site_star(spark, d), d, plans.MERGE_SITE_STAR_SQL) > 0
