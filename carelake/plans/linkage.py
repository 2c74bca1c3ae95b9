"""Site integration jobs: link site patients to insured people, re-key the site star schema, merge, audit.

Each job takes ``(spark, source_dir)``. The pseudonym map is computed once per job by the
de-identification job; the link table is written to a run folder and read back before the three
re-keying steps reuse it, so the full outer join of the crosswalk runs once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.shape import conform
from carelake.operators import deid
from carelake.operators import dimensions as dims
from carelake.operators import linkage as lk
from carelake.operators import terminology as term
from carelake.plans import warehouse
from carelake.plans.cdm import AS_OF
from carelake.plans.deid import (
    BENE_PSEUDONYMS_SQL,
    MEDICAID_PSEUDONYMS_SQL,
    _bene_map,
    _tables,
    written_bene_map,
)
from carelake.plans.pipeline import release_delivery
from carelake.session import work_dir
from carelake.sources.store import write_new
from carelake.sources.tables import read_table

# Id blocks of the three sites in the merged warehouse.
SITES = [
    lk.Site("north", 10_000_000_000_000),
    lk.Site("south", 20_000_000_000_000),
    lk.Site("east", 30_000_000_000_000),
]

LINK_COLUMNS = (
    "patient_num bigint, xw_bene_id string, bene_id string, bene_id_deid bigint, cms_date_shift_days int, "
    "cms_dob_shift_months int, pat_match int, sex_match int, dob_match int, bh_date_shift_days int, "
    "bh_dob_date_shift int"
)
TRUSTED_COLUMNS = "patient_num bigint, xw_bene_id string, bene_id string"
PATIENT_COLUMNS = (
    "old_patient_num bigint, patient_num bigint, linked boolean, birth_date timestamp, death_date timestamp, "
    "update_date timestamp, sex_cd string, upload_id bigint"
)
VISIT_COLUMNS = (
    "old_encounter_num bigint, encounter_num bigint, patient_num bigint, start_date timestamp, end_date timestamp, "
    "update_date timestamp, upload_id bigint"
)
FACT_COLUMNS = (
    "encounter_num bigint, patient_num bigint, concept_cd string, instance_num bigint, provider_id string, "
    "tval_char string, nval_num double, start_date timestamp, upload_id bigint"
)

MERGED_PATIENT_COLUMNS = "patient_num bigint, origin string, birth_date timestamp"


def _links(spark: SparkSession, source_dir: str, bene_map: DataFrame | None = None) -> DataFrame:
    patients = read_table(spark, source_dir, "site_patients")
    crosswalk = read_table(spark, source_dir, "site_crosswalk")
    if bene_map is None:
        bene_map = _bene_map(spark, _tables(spark, source_dir))
    return lk.link_crosswalk(patients, crosswalk, bene_map)


def site_hash_map(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each site patient's linkage hash, day shift and birth offset."""
    birth_dates = read_table(spark, source_dir, "site_birth_dates")
    return lk.site_hash_map(read_table(spark, source_dir, "site_patients"), birth_dates)


def site_birth_date_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Do birth offset and day shift turn the true birth dates into the released ones? Counts per site."""
    birth_dates = read_table(spark, source_dir, "site_birth_dates")
    return lk.audit_birth_dates(read_table(spark, source_dir, "site_patients"), birth_dates)


def link_crosswalk(spark: SparkSession, source_dir: str) -> DataFrame:
    """All site patients and all insured people, linked through the crosswalk hash."""
    return conform(_links(spark, source_dir), LINK_COLUMNS)


def _trusted(
    spark: SparkSession, source_dir: str, folder: str | None = None, bene_map: DataFrame | None = None
) -> DataFrame:
    """Trusted links; all links and how ambiguous they are stay in ``folder``/flagged_links for the audit."""
    folder = folder or work_dir(spark, "links")
    flagged = lk.flag_ambiguous_links(_links(spark, source_dir, bene_map))
    flagged = spark.read.parquet(write_new(flagged, f"{folder}/flagged_links"))
    return spark.read.parquet(write_new(lk.trusted_links(flagged), f"{folder}/trusted"))


def trusted_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unambiguous one-to-one links between site patients and insured people."""
    return conform(_trusted(spark, source_dir), TRUSTED_COLUMNS)


def _keys(spark, source_dir, folder=None, bene_map=None):
    patients = read_table(spark, source_dir, "site_patients")
    visits = read_table(spark, source_dir, "site_visits")
    constants = lk.site_constants(spark, SITES, patients, visits)
    keys = lk.patient_keys(patients, _trusted(spark, source_dir, folder, bene_map), constants)
    if folder:
        keys = spark.read.parquet(write_new(keys, f"{folder}/patient_keys"))
    return patients, visits, constants, keys


def rekey_site_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site patients in the claims identity and timeline when linked, else in the site's id block."""
    patients, _, _, keys = _keys(spark, source_dir)
    return conform(lk.rekey_patients(patients, keys), PATIENT_COLUMNS)


def rekey_site_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site visits with offset encounter numbers, new patient numbers and the claims timeline."""
    _, visits, constants, keys = _keys(spark, source_dir)
    return conform(lk.rekey_visits(visits, keys, constants), VISIT_COLUMNS)


def rekey_site_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Site facts with new patient and encounter numbers and timeline, without free text or providers."""
    _, _, constants, keys = _keys(spark, source_dir)
    facts = read_table(spark, source_dir, "site_facts")
    return conform(lk.rekey_facts(facts, keys, constants), FACT_COLUMNS)


def _rekey_sites(
    spark: SparkSession, source_dir: str, folder: str, bene_map: DataFrame
) -> tuple[dict[str, DataFrame], DataFrame, DataFrame]:
    """Link and re-key all sites; the tables are written under ``folder``. Also returns site constants and the audit."""
    patients, visits, constants, keys = _keys(spark, source_dir, folder, bene_map)
    facts = read_table(spark, source_dir, "site_facts")
    rekeyed = {
        "site_patients": lk.rekey_patients(patients, keys),
        "site_visits": lk.rekey_visits(visits, keys, constants),
        "site_facts": lk.rekey_facts(facts, keys, constants),
    }
    rekeyed = {name: spark.read.parquet(write_new(df, f"{folder}/{name}")) for name, df in rekeyed.items()}
    audit = lk.linkage_audit(patients, visits, facts, *rekeyed.values(), spark.read.parquet(f"{folder}/trusted"),
                             constants)
    return rekeyed, constants, audit


def _claims_patients(spark: SparkSession, source_dir: str, bene_map: DataFrame, medicaid_map: DataFrame) -> DataFrame:
    """Everyone in the claims with birth, death, vital status and demographics, dates moved by their own shifts."""
    people = deid.person_shifts(bene_map, medicaid_map)
    summary = deid.shift_summary(read_table(spark, source_dir, "bene_summary"), people, "bene_birth_dt", "bene_death_dt")
    medicaid = deid.shift_summary(read_table(spark, source_dir, "medicaid_summary"), people, "el_dob", "el_dod")
    vitals = dims.patient_vitals(summary, medicaid, AS_OF).drop("age_in_years_num")
    described = dims.patient_demographics(summary, medicaid, read_table(spark, source_dir, "code_map"))
    known = vitals.join(described, "bene_id", "left").withColumnsRenamed(
        {"bene_id": "patient_num", "sex": "sex_cd", "race": "race_cd"}
    )
    return people.select("patient_num").distinct().join(known, "patient_num", "left").withColumns(
        {c: F.col(c).cast("timestamp_ntz") for c in ("birth_date", "death_date")}
    )


def integrate_sites(spark: SparkSession, source_dir: str, folder: str | None = None) -> dict[str, DataFrame]:
    """Link and re-key all sites and add them to the claims warehouse; returns the audit and the merged tables.

    The claims part is built from released tables, so that both parts share pseudonyms and shifted dates. Every merged
    table is written under ``folder``/merged. Stops when the de-identification audit fails.
    """
    folder = folder or work_dir(spark, "site-integration")
    released = release_delivery(spark, source_dir, f"{folder}/deid")
    bene_map = spark.read.parquet(f"{folder}/deid/maps/bene_map")
    medicaid_map = spark.read.parquet(f"{folder}/deid/maps/medicaid_map")
    sites, constants, audit = _rekey_sites(spark, source_dir, folder, bene_map)

    def written(name: str, df: DataFrame) -> DataFrame:
        return spark.read.parquet(write_new(df, f"{folder}/merged/{name}"))

    numbers = deid.released_person_numbers(bene_map, medicaid_map)
    numbers = spark.read.parquet(write_new(numbers, f"{folder}/released_numbers"))
    claims = _claims_patients(spark, source_dir, bene_map, medicaid_map)
    visits = warehouse.visit_dimension(spark, released, numbers)
    facts = warehouse.claims_observations(spark, released, numbers)
    merged = {
        "patient_dimension": written("patient_dimension", lk.merge_patients(claims, sites["site_patients"], constants)),
        "visit_dimension": written(
            "visit_dimension",
            lk.append_site_rows(visits, sites["site_visits"].drop("old_encounter_num"), constants, "providerid")),
        "observation_fact": written(
            "observation_fact", lk.append_site_rows(facts, sites["site_facts"], constants, "provider_id")),
    }
    ontology = read_table(spark, source_dir, "ontology_terms")
    facts = merged["observation_fact"]
    concepts = term.concept_dimension(ontology).select("concept_path", "concept_cd", "name_char")
    site_concepts = lk.code_paths(facts.where(F.col("site").isNotNull()), ontology, "concept_cd")
    merged["concept_dimension"] = written("concept_dimension", concepts.unionByName(site_concepts))
    merged["modifier_dimension"] = written("modifier_dimension", lk.code_paths(facts, ontology, "modifier_cd"))
    return {"audit": audit, **merged}


def merge_site_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Patients of the warehouse that holds the claims and all sites, with the part that each comes from."""
    return conform(integrate_sites(spark, source_dir)["patient_dimension"], MERGED_PATIENT_COLUMNS)


def linkage_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Checks of the re-keyed sites: one-to-one links, conserved counts, ids inside their blocks."""
    folder = work_dir(spark, "linkage-audit")
    bene_map = written_bene_map(spark, _tables(spark, source_dir), folder)
    return _rekey_sites(spark, source_dir, folder, bene_map)[2]


def site_integration(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole integration of all sites; returns its audit, with every merged table written."""
    return integrate_sites(spark, source_dir)["audit"]


# ---------------------------------------------------------------------------------------------------------
# Plain-SQL statements of the results.

_BLOCKS = "(VALUES " + ", ".join(f"('{s.name}', {s.block_start})" for s in SITES) + ") AS blocks(site, block_start)"


SITE_HASH_MAP_SQL = """
SELECT p.patient_num, p.date_shift, CAST(b.birth_date_hipaa - b.birth_date AS INTEGER) AS dob_date_shift,
       p.patient_num_hash
FROM site_patients p JOIN site_birth_dates b ON b.patient_num = p.patient_num
"""


def _link_sql() -> str:
    return f"""
WITH m AS ({BENE_PSEUDONYMS_SQL}),
s AS (
  SELECT p.patient_num, x.bene_id AS xw_bene_id, x.pat_match, x.sex_match, x.dob_match,
         p.date_shift AS bh_date_shift_days, p.dob_date_shift AS bh_dob_date_shift
  FROM site_patients p LEFT JOIN site_crosswalk x ON x.patient_num_hash = p.patient_num_hash
)
SELECT DISTINCT s.patient_num, s.xw_bene_id, m.bene_id, m.bene_id_deid, m.date_shift_days AS cms_date_shift_days,
       m.dob_shift_months AS cms_dob_shift_months, s.pat_match, s.sex_match, s.dob_match, s.bh_date_shift_days,
       s.bh_dob_date_shift
FROM s FULL OUTER JOIN m ON s.xw_bene_id = m.bene_id
"""


LINK_CROSSWALK_SQL = _link_sql()

_TRUSTED_FULL_SQL = f"""
WITH resolved AS (
  SELECT * FROM ({LINK_CROSSWALK_SQL}) l WHERE patient_num IS NOT NULL AND bene_id IS NOT NULL AND xw_bene_id IS NOT NULL
)
SELECT DISTINCT patient_num, xw_bene_id, bene_id, bene_id_deid, cms_date_shift_days, cms_dob_shift_months
FROM resolved
QUALIFY count(DISTINCT patient_num) OVER (PARTITION BY bene_id) = 1
    AND count(DISTINCT bene_id) OVER (PARTITION BY patient_num) = 1
"""

TRUSTED_LINKS_SQL = f"SELECT DISTINCT patient_num, xw_bene_id, bene_id FROM ({_TRUSTED_FULL_SQL}) t"

_KEYS_SQL = f"""
SELECT p.patient_num AS old_patient_num, p.site,
       t.bene_id_deid IS NOT NULL AS linked,
       coalesce(t.bene_id_deid, p.patient_num - sm.pmin + blocks.block_start) AS new_patient_num,
       CASE WHEN t.bene_id_deid IS NOT NULL THEN coalesce(t.cms_date_shift_days, 0) - p.date_shift ELSE 0 END
         AS day_move,
       CASE WHEN t.bene_id_deid IS NOT NULL THEN p.dob_date_shift ELSE 0 END AS dob_day_move,
       CASE WHEN t.bene_id_deid IS NOT NULL THEN coalesce(t.cms_dob_shift_months, 0) ELSE 0 END AS dob_month_move
FROM site_patients p
LEFT JOIN ({_TRUSTED_FULL_SQL}) t ON t.patient_num = p.patient_num
LEFT JOIN (SELECT site, min(patient_num) AS pmin FROM site_patients GROUP BY site) sm ON sm.site = p.site
LEFT JOIN {_BLOCKS} ON blocks.site = p.site
"""


def _months_ts(ts: str, months: str) -> str:
    day = f"CAST({ts} AS DATE)"
    moved = (f"CASE WHEN {day} = last_day({day}) THEN last_day({day} + to_months({months})) "
             f"ELSE CAST({day} + to_months({months}) AS DATE) END")
    return f"(CAST({moved} AS TIMESTAMP) + ({ts} - CAST({day} AS TIMESTAMP)))"


REKEY_SITE_PATIENTS_SQL = f"""
WITH k AS ({_KEYS_SQL})
SELECT p.patient_num AS old_patient_num, k.new_patient_num AS patient_num, k.linked,
       CASE WHEN k.linked THEN {_months_ts("p.birth_date + to_days(k.day_move - k.dob_day_move)", "k.dob_month_move")}
            ELSE p.birth_date END AS birth_date,
       p.death_date + to_days(k.day_move) AS death_date, p.update_date + to_days(k.day_move) AS update_date,
       p.sex_cd, -p.upload_id AS upload_id
FROM site_patients p JOIN k ON k.old_patient_num = p.patient_num
"""

_ENC_MIN = "(SELECT site, min(encounter_num) AS emin FROM site_visits GROUP BY site) em"

REKEY_SITE_VISITS_SQL = f"""
WITH k AS ({_KEYS_SQL})
SELECT v.encounter_num AS old_encounter_num,
       v.encounter_num - em.emin + blocks.block_start + {lk.ENCOUNTER_BLOCK_OFFSET} AS encounter_num,
       coalesce(k.new_patient_num, v.patient_num - sm.pmin + blocks.block_start) AS patient_num,
       v.start_date + to_days(coalesce(k.day_move, 0)) AS start_date,
       v.end_date + to_days(coalesce(k.day_move, 0)) AS end_date, v.update_date, -v.upload_id AS upload_id
FROM site_visits v
LEFT JOIN k ON k.old_patient_num = v.patient_num
LEFT JOIN {_ENC_MIN} ON em.site = v.site
LEFT JOIN (SELECT site, min(patient_num) AS pmin FROM site_patients GROUP BY site) sm ON sm.site = v.site
LEFT JOIN {_BLOCKS} ON blocks.site = v.site
"""

REKEY_SITE_FACTS_SQL = f"""
WITH k AS ({_KEYS_SQL})
SELECT f.encounter_num - em.emin + blocks.block_start + {lk.ENCOUNTER_BLOCK_OFFSET} AS encounter_num,
       k.new_patient_num AS patient_num, f.concept_cd, f.instance_num, '@' AS provider_id,
       CASE WHEN f.valtype_cd = 'N' AND f.tval_char = 'E' THEN 'E' END AS tval_char, f.nval_num,
       f.start_date + to_days(coalesce(k.day_move, 0)) AS start_date, -f.upload_id AS upload_id
FROM site_facts f
LEFT JOIN k ON k.old_patient_num = f.patient_num
LEFT JOIN {_ENC_MIN} ON em.site = k.site
LEFT JOIN {_BLOCKS} ON blocks.site = k.site
"""

MERGE_SITE_STAR_SQL = f"""
WITH benes AS ({BENE_PSEUDONYMS_SQL}), persons AS ({MEDICAID_PSEUDONYMS_SQL}),
mapped AS (
  SELECT p.msis_id, p.state_cd, p.msis_id_deid, max(b.bene_id_deid) AS linked
  FROM persons p LEFT JOIN benes b ON b.bene_id = p.bene_id GROUP BY ALL
),
numbered AS (
  SELECT *, coalesce(linked, (SELECT max(bene_id_deid) FROM benes)
    + row_number() OVER (PARTITION BY linked IS NULL ORDER BY msis_id_deid, state_cd)) AS patient_num
  FROM mapped
),
people AS (
  SELECT bene_id_deid AS patient_num, date_shift_days, dob_shift_months FROM benes
  UNION ALL
  SELECT n.patient_num, p.date_shift_days, p.dob_shift_months
  FROM numbered n JOIN persons p ON p.msis_id = n.msis_id AND p.state_cd = n.state_cd WHERE n.linked IS NULL
),
births AS (
  SELECT b.bene_id_deid AS patient_num, s.bene_birth_dt AS birth FROM bene_summary s JOIN benes b ON b.bene_id = s.bene_id
  UNION ALL
  SELECT n.patient_num, s.el_dob FROM medicaid_summary s JOIN numbered n ON n.msis_id = s.msis_id AND n.state_cd = s.state_cd
),
latest AS (SELECT patient_num, CAST(max(birth) AS TIMESTAMP) AS birth FROM births GROUP BY patient_num)
SELECT p.patient_num, 'claims' AS origin,
       CASE WHEN p.dob_shift_months IS NOT NULL THEN {_months_ts("l.birth", "p.dob_shift_months")}
            ELSE l.birth + to_days(p.date_shift_days) END AS birth_date
FROM people p LEFT JOIN latest l ON l.patient_num = p.patient_num
UNION ALL
SELECT r.patient_num, s.site, r.birth_date
FROM ({REKEY_SITE_PATIENTS_SQL}) r JOIN site_patients s ON s.patient_num = r.old_patient_num
WHERE r.patient_num NOT IN (SELECT patient_num FROM people)
"""
