"""Claims warehouse jobs: the keyed fact load, its ledger and audits, visits and encounter reports.

Each job takes ``(spark, source_dir)``; jobs that write take their warehouse folder from a fresh run folder
inside the session's shared checkpoint folder unless one is given.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carelake.functions.keys import medicaid_key
from carelake.functions.numbering import ntile_assign
from carelake.functions.shape import conform
from carelake.operators import cdm, deid, dimensions, encounters, quality
from carelake.operators import facts as fct
from carelake.operators import terminology as term
from carelake.plans import cdm as cdm_plans
from carelake.plans.deid import secret_of
from carelake.plans.facts import ATTACH_CLAIM_ENCOUNTERS_SQL, STAY_ENCOUNTER_NUMBERS_SQL
from carelake.session import work_dir
from carelake.sources import uploads as up
from carelake.sources.store import new_version_id, write_new
from carelake.sources.tables import CLAIMS_TABLES, read_table, read_tables

SOURCE_CD = "CMS"
LOAD_TABLES = ("bene_summary", "medicaid_summary", "inpatient_stays", "carrier_claims", "carrier_lines", "drug_events")
VISIT_TABLES = ("inpatient_stays", "carrier_claims", "carrier_lines")
MAX_NULL_START_SHARE = 0.01
# Person-id ranges of a fact load: each table is loaded as one upload per range.
KEY_RANGES = 20
# Upload keys of a load: table number times this, plus the range number.
RANGE_KEY = 100_000
OBSERVATION_COLUMNS = [
    "encounter_num", "patient_num", "concept_cd", "provider_id", "start_date", "modifier_cd", "instance_num",
    "valtype_cd", "tval_char", "nval_num", "valueflag_cd", "quantity_num", "units_cd", "end_date", "location_cd",
    "observation_blob", "confidence_num", "update_date", "download_date", "import_date", "sourcesystem_cd",
]


def observation_facts(
    keyed: DataFrame, source_cd: str = SOURCE_CD, download_date: dt.datetime | None = None, extra: tuple = ()
) -> DataFrame:
    """Conform keyed facts to the observation fact columns, stamping source and dates; ``extra`` ride along."""
    now = download_date or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    values = {
        "valueflag_cd": F.lit(None).cast("string"),
        "units_cd": F.lit(None).cast("string"),
        "location_cd": F.lit(None).cast("string"),
        "observation_blob": F.lit(None).cast("string"),
        "download_date": F.lit(now).cast("timestamp_ntz"),
        "import_date": F.lit(now).cast("timestamp_ntz"),
        "sourcesystem_cd": F.lit(source_cd),
    }
    return keyed.select(*[values.get(c, F.col(c)).alias(c) for c in OBSERVATION_COLUMNS], *extra)


def numbered_people(spark: SparkSession, tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Everyone's ``patient_num``, written to ``folder``. It depends on ids alone, so no dates are read for it."""
    secret = secret_of(spark)
    benes = deid.assign_pseudonyms(deid.person_universe(tables), secret)
    benes = spark.read.parquet(write_new(benes, f"{folder}/bene_numbers"))
    medicaid = deid.medicaid_persons(tables["medicaid_summary"], secret)
    medicaid = spark.read.parquet(write_new(medicaid, f"{folder}/medicaid_numbers"))
    return spark.read.parquet(write_new(deid.person_numbers(benes, medicaid), f"{folder}/people"))


def claims_fact_load(
    spark: SparkSession, source_dir: str, warehouse: str | None = None, ranges: int = KEY_RANGES
) -> DataFrame:
    """Load every claims table into keyed, audited facts, one upload per table and person-id range.

    Person ids are split into ``ranges`` ranges of near-equal count (as text, in order). The pseudonym map,
    the range of each person and the stay numbers are written once per run, under ``runs/``; the facts of
    all tables are keyed together and every upload is written by one job. Each upload's facts without a
    start date are dropped, and the upload is refused when they exceed 1%. Facts that name no known person are
    left out too; each table that has any gets a ``FAILED`` ledger row with their number. Returns the run's ledger.
    """
    warehouse = warehouse or work_dir(spark, "warehouse")
    run = f"{warehouse}/runs/{new_version_id()}"
    tables = read_tables(spark, source_dir, CLAIMS_TABLES)
    people = numbered_people(spark, tables, run)
    # A person with several ids is placed by the first, so that all their facts go to one range.
    first_ids = people.groupBy("patient_num").agg(F.min("bene_id").alias("bene_id"))
    assigned, used = ntile_assign(first_ids, "bene_id", ranges)
    placed = first_ids.join(assigned, "bene_id").drop("bene_id")
    patients = spark.read.parquet(write_new(people.join(placed, "patient_num"), f"{run}/patients"))
    stays = tables["inpatient_stays"]
    numbers = spark.read.parquet(write_new(encounters.stay_encounter_numbers(stays), f"{run}/stay_numbers"))
    keys = spark.read.parquet(write_new(encounters.person_keys(patients, stays, numbers), f"{run}/person_keys"))
    labels = {t * RANGE_KEY + c: f"{name}_{c:03d}" for t, name in enumerate(LOAD_TABLES) for c in range(1, used + 1)}

    def keyed_by_upload(name: str, **options) -> DataFrame:
        part = fct.keyed_facts(name, tables[name], keys, numbers, **options)
        return part.withColumn("__table", F.lit(LOAD_TABLES.index(name)))

    def observations(keyed: DataFrame) -> DataFrame:
        upload = F.col("__table") * RANGE_KEY + F.col("chunk_num")
        return observation_facts(keyed.withColumn("__upload", upload), extra=("__upload",))

    def placed(files: dict[int, int]) -> DataFrame:
        parts = []
        for t, name in enumerate(LOAD_TABLES):
            most = max((n for upload, n in files.items() if upload // RANGE_KEY == t), default=0)
            if most:
                place = partial(fct.in_files, name=name, files=most, ranges=used, range_number=F.col("chunk_num"))
                parts.append(keyed_by_upload(name, place=place))
        return observations(reduce(DataFrame.unionByName, parts))

    keyed = reduce(DataFrame.unionByName, [keyed_by_upload(name, keep_unmapped=True) for name in LOAD_TABLES])
    unmapped = Observation()
    nobody = F.col("patient_num").isNull()
    keyed = keyed.observe(
        unmapped, *[F.count_if(nobody & (F.col("__table") == t)).alias(name) for t, name in enumerate(LOAD_TABLES)]
    )
    up.load_ranged_uploads(observations(keyed.where(~nobody)), warehouse, labels, SOURCE_CD, "__upload", "claims_fact_load",
                           MAX_NULL_START_SHARE, placed)
    for name, n in unmapped.get.items():
        if n:
            label = f"{name}_unmapped"
            upload_id, attempt = up.begin_upload(spark, warehouse, label, SOURCE_CD, "claims_fact_load")
            up.finish_upload(spark, warehouse, upload_id, label, SOURCE_CD, attempt, 0, up.FAILED,
                             f"{n} facts name no known person", "claims_fact_load")
    return up.current_ledger(spark, warehouse).drop("seq")


def written_keys(stays: DataFrame, patients: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Person keys and stay numbers, which key any claims row; written to ``folder`` and read back."""
    read = stays.sparkSession.read
    numbers = read.parquet(write_new(encounters.stay_encounter_numbers(stays), f"{folder}/stay_numbers"))
    return read.parquet(write_new(encounters.person_keys(patients, stays, numbers), f"{folder}/person_keys")), numbers


def keyed_claims_facts(
    tables: dict[str, DataFrame], names: tuple[str, ...], keys: tuple[DataFrame, DataFrame], schemes: frozenset | None = None
) -> DataFrame:
    """Facts of the named claims tables with patient and encounter numbers, from the keys of :func:`written_keys`."""
    return reduce(DataFrame.unionByName, [fct.keyed_facts(name, tables[name], *keys, schemes) for name in names])


def claims_observations(spark: SparkSession, source_dir: str, patients: DataFrame) -> DataFrame:
    """Dated facts of every claims table with patient and encounter numbers, as observation facts."""
    tables = read_tables(spark, source_dir, CLAIMS_TABLES)
    keys = written_keys(tables["inpatient_stays"], patients, work_dir(spark, "observations"))
    keyed = keyed_claims_facts(tables, LOAD_TABLES, keys)
    return observation_facts(keyed.where(F.col("start_date").isNotNull()))


OTHER_FACT_COLUMNS = (
    "source_table string, bene_id string, concept_cd string, start_date timestamp, provider_id string, "
    "quantity_num double, confidence_num double"
)


def load_other_claims(
    spark: SparkSession, source_dir: str, sources: dict[str, DataFrame], warehouse: str | None = None
) -> DataFrame:
    """Load claims beyond the six tables of ``source_dir``, one upload per source; returns their coded facts.

    ``sources`` holds outpatient, Medicaid or older drug claims under names that ``LOAD_SPECS`` knows. Their people are
    numbered together with those of ``source_dir``, and days within a hospital stay there take its encounter. Facts of
    other columns are loaded too. Facts that name no person are left out.
    """
    warehouse = warehouse or work_dir(spark, "other-claims")
    run = f"{warehouse}/runs/{new_version_id()}"
    tables = read_tables(spark, source_dir, CLAIMS_TABLES)
    keys = written_keys(tables["inpatient_stays"], numbered_people(spark, {**tables, **sources}, run), run)
    names = sorted(sources)

    def facts(files: dict[int, int] | None = None) -> DataFrame:
        parts = []
        for n, name in enumerate(names):
            if files is None or n in files:
                place = partial(fct.in_files, name=name, files=files[n]) if files else None
                parts.append(fct.keyed_facts(name, sources[name], *keys, place=place).withColumn("__upload", F.lit(n)))
        return reduce(DataFrame.unionByName, parts)

    up.load_ranged_uploads(facts(), warehouse, dict(enumerate(names)), SOURCE_CD, "__upload", "load_other_claims",
                           MAX_NULL_START_SHARE, facts)
    return conform(up.uploaded_facts(spark, warehouse).where(fct.is_coded()), OTHER_FACT_COLUMNS)


def known_people(tables: dict[str, DataFrame]) -> DataFrame:
    """``person``: every ``bene_id`` and every Medicaid key that the claims tables name."""
    ids = tables["medicaid_summary"].select(medicaid_key().alias("person"))
    for table in tables.values():
        ids = ids.union(table.select("bene_id"))
    return ids.where(F.col("person").isNotNull()).distinct()


def fact_attachment_losses(spark: SparkSession, source_dir: str, known: DataFrame) -> DataFrame:
    """Facts and people lost per fact set when the delivery's facts are attached to ``known`` people only.

    It tells before a load whether the patient mapping is older than the claims.
    """
    tables = read_tables(spark, source_dir, CLAIMS_TABLES)
    sets = {
        "bene_summary_facts": fct.bene_summary_facts(tables["bene_summary"]),
        "medicaid_summary_facts": fct.medicaid_summary_facts(tables["medicaid_summary"]),
        "carrier_diagnosis_facts": fct.carrier_diagnosis_facts(tables["carrier_claims"]),
        "stay_diagnosis_facts": fct.stay_diagnosis_facts(tables["inpatient_stays"]),
        "stay_procedure_facts": fct.stay_procedure_facts(tables["inpatient_stays"]),
        "carrier_line_facts": fct.carrier_line_facts(tables["carrier_lines"]),
        "drug_fill_facts": fct.drug_fill_facts(tables["drug_events"]),
    }
    person = {name: F.col("bene_id") for name in sets}
    person["medicaid_summary_facts"] = F.coalesce("bene_id", medicaid_key())
    return quality.attachment_losses({n: f.select(person[n].alias("person")) for n, f in sets.items()}, known)


def null_start_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gate claim-line facts dated by first expense date: counts, share and whether the upload passed."""
    lines = read_table(spark, source_dir, "carrier_lines")
    facts = lines.select(
        "clm_id", "line_num", "bene_id", F.col("line_1st_expns_dt").cast("timestamp_ntz").alias("start_date")
    )
    warehouse = work_dir(spark, "gate")
    _, gate = up.load_upload(facts, warehouse, "carrier_lines", SOURCE_CD, "null_start_gate", MAX_NULL_START_SHARE)
    return spark.createDataFrame(
        [(gate["total"], gate["null_start"], gate["share"], gate["passed"])],
        "total long, null_start long, share double, passed boolean",
    )


def _yearly_diagnosis_uploads(spark, source_dir, warehouse, step_log=None):
    claims = read_table(spark, source_dir, "carrier_claims")
    years = sorted(r[0] for r in claims.select(F.year("extract_dt")).distinct().collect())
    for y in years:
        facts = fct.carrier_diagnosis_facts(claims.where(F.year("extract_dt") == y))
        up.load_upload(facts, warehouse, f"carrier_claims_{y}", SOURCE_CD, "carrier_diagnosis_facts",
                       MAX_NULL_START_SHARE, step_log)
    return years


def promote_uploads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uploads finished in a workspace and promoted to production; returns production's ledger."""
    root = work_dir(spark, "promote")
    work, prod = f"{root}/work", f"{root}/prod"
    _yearly_diagnosis_uploads(spark, source_dir, work)
    first = up.current_ledger(spark, work).orderBy("upload_id").limit(1)
    # Production already holds the first upload; promotion must copy only the others.
    row = first.first()
    facts = spark.read.parquet(f"{up.facts_path(work)}/upload_id={row.upload_id}/attempt={row.attempt}")
    loaded = up.write_attempt(facts, prod, row.upload_id, row.attempt)
    up.finish_upload(spark, prod, row.upload_id, row.upload_label, row.source_cd, row.attempt, loaded, up.OK)
    up.promote_uploads(spark, work, prod)
    return up.current_ledger(spark, prod).drop("seq")


def load_throughput(spark: SparkSession, source_dir: str) -> DataFrame:
    """Throughput of the yearly diagnosis uploads by status, from the load ledger."""
    warehouse = work_dir(spark, "throughput")
    _yearly_diagnosis_uploads(spark, source_dir, warehouse)
    return quality.load_throughput(up.current_ledger(spark, warehouse))


STEP_LOG_SCHEMA = (
    "event string, name string, upload_id long, rows long, status string, start string, end string, "
    "seconds double, parent string"
)


def step_log_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Insert rate per upload, finished top-level steps and a flattened step tree, from JSON step logs."""
    warehouse = work_dir(spark, "steps")
    lines: list[str] = []
    started = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    _yearly_diagnosis_uploads(spark, source_dir, warehouse, lines)
    ended = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    lines.append(up.step_log_line("run", name="carrier_diagnosis_facts", rows=None, status=up.OK,
                                  start=started.isoformat(), end=ended.isoformat(),
                                  seconds=(ended - started).total_seconds(), parent=None))
    log_path = f"{warehouse}/step_log"
    spark.createDataFrame([(x,) for x in lines], "value string").coalesce(1).write.text(log_path)
    return step_log_views(spark.read.schema(STEP_LOG_SCHEMA).json(log_path))


# A step starts a path if it has no parent, or one that the log lacks.
STEP_PATHS_SQL = """
WITH RECURSIVE steps AS (SELECT name, min(parent) AS parent FROM {log} GROUP BY name),
paths(name, path) AS (
  SELECT s.name, concat_ws('/', s.parent, s.name) FROM steps s LEFT ANTI JOIN steps p ON p.name = s.parent
  UNION ALL
  SELECT s.name, concat(p.path, '/', s.name) FROM steps s JOIN paths p ON s.parent = p.name
)
SELECT name, path FROM paths
"""


def step_log_views(log: DataFrame) -> DataFrame:
    """Three views of step records as one table: ``rate``, ``top`` and ``tree`` rows.

    A ``tree`` row is named by the path of its step, from the step that started everything.
    """
    paths = log.sparkSession.sql(STEP_PATHS_SQL, log=log)
    rate = log.where(F.col("event") == "upload").select(
        F.lit("rate").alias("view"), "name", F.col("rows").alias("rows"),
        F.round(F.try_divide(F.col("rows"), F.col("seconds")), 1).alias("value"), "status",
    )
    top = log.where(F.col("parent").isNull() & (F.col("status") == up.OK)).select(
        F.lit("top").alias("view"), "name", "rows", F.col("seconds").alias("value"), "status"
    )
    tree = log.join(paths, "name", "left").select(
        F.lit("tree").alias("view"),
        F.coalesce("path", "name").alias("name"),
        "rows", F.col("seconds").alias("value"), "status",
    )
    return rate.unionByName(top).unionByName(tree)


# ---------------------------------------------------------------------------------------------------------
# Visits and encounter-based reports


def keyed_visit_facts(spark: SparkSession, source_dir: str, patients: DataFrame | None = None) -> DataFrame:
    """Keyed facts of stays, claims and lines, written once to a run folder and read back for reuse.

    ``patients`` maps ``bene_id`` to ``patient_num``; by default the pseudonym map of the delivery.
    """
    tables = read_tables(spark, source_dir, CLAIMS_TABLES)
    folder = work_dir(spark, "visits")
    if patients is None:
        patients = numbered_people(spark, tables, folder)
    keyed = keyed_claims_facts(tables, VISIT_TABLES, written_keys(tables["inpatient_stays"], patients, folder))
    return spark.read.parquet(write_new(keyed, f"{folder}/keyed_facts"))


def _visits(spark, source_dir, keyed):
    ranks = term.encounter_code_ranks(read_table(spark, source_dir, "ontology_terms"))
    return dimensions.visit_dimension(dimensions.encounter_code_facts(keyed, ranks))


def visit_dimension(spark: SparkSession, source_dir: str, patients: DataFrame | None = None) -> DataFrame:
    """Visit dimension of the claims: one row per encounter and patient that a visit field is known of."""
    tables, keys = _visit_inputs(spark, source_dir, patients)
    return _typed_visits(spark, source_dir, tables, keys)


def _visit_inputs(spark, source_dir, patients):
    tables = read_tables(spark, source_dir, CLAIMS_TABLES)
    folder = work_dir(spark, "visits")
    if patients is None:
        patients = numbered_people(spark, tables, folder)
    return tables, written_keys(tables["inpatient_stays"], patients, folder)


def _typed_visits(spark, source_dir, tables, keys):
    """Visits from those facts alone whose concept sets a visit field; no others are made."""
    ranks = term.encounter_code_ranks(read_table(spark, source_dir, "ontology_terms"))
    field_concepts = ranks.select("concept_cd").distinct().withColumn("__sets_field", F.lit(True))
    # The schemes that can set a visit field: one per source column, a handful in all.
    schemes = frozenset(
        r[0] for r in ranks.select(F.substring_index("concept_cd", ":", 1)).distinct().collect()
    ) | {dimensions.DRG_PREFIX.rstrip(":")}
    facts = keyed_claims_facts(tables, VISIT_TABLES, keys, schemes)
    keyed = (
        facts.join(field_concepts, "concept_cd", "left")
        .where(F.col("__sets_field").isNotNull() | F.col("concept_cd").startswith(dimensions.DRG_PREFIX))
        .drop("__sets_field")
    )
    return dimensions.visit_dimension(dimensions.encounter_code_facts(keyed, ranks))


def cdm_encounter(spark: SparkSession, source_dir: str, patients: DataFrame | None = None) -> DataFrame:
    """ENCOUNTER table: the visit dimension, and the encounters of records that tell no visit field.

    So every diagnosis and procedure finds its encounter here.
    """
    tables, keys = _visit_inputs(spark, source_dir, patients)
    visits = _typed_visits(spark, source_dir, tables, keys)
    records = reduce(DataFrame.unionByName, [fct.encounter_records(name, tables[name], *keys) for name in VISIT_TABLES])
    return cdm.cdm_encounter(dimensions.complete_visits(visits, records))


def encounters_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encounters, patients and known-provider visits per encounter type."""
    return quality.encounters_by_type(cdm_encounter(spark, source_dir))


def _with_enc_type(rows: DataFrame, visits: DataFrame) -> DataFrame:
    types = visits.select("encounter_num", "patient_num", F.col("inout_cd").alias("enc_type"))
    return rows.join(types, ["encounter_num", "patient_num"], "left").withColumn(
        "encounterid", F.col("encounter_num").cast("string")
    )


def diagnoses_per_encounter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Diagnosis records, encounters and their ratio per encounter type."""
    keyed = keyed_visit_facts(spark, source_dir)
    visits = _visits(spark, source_dir, keyed)
    lookup = term.diagnosis_code_lookup(read_table(spark, source_dir, "ontology_terms"))
    dx = keyed.where(F.col("modifier_cd").startswith("DX:")).join(lookup.select("concept_cd"), "concept_cd", "left_semi")
    return quality.diagnoses_per_encounter(_with_enc_type(dx, visits).withColumn(
        "enc_type", F.coalesce("enc_type", F.lit(cdm.NO_INFORMATION))))


def procedures_per_encounter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Procedure records and encounters per encounter type, also for known code types."""
    keyed = keyed_visit_facts(spark, source_dir)
    visits = _visits(spark, source_dir, keyed)
    lookup = term.procedure_code_lookup(read_table(spark, source_dir, "ontology_terms"))
    px = keyed.where(F.col("modifier_cd") == fct.PX_MODIFIER).join(lookup, "concept_cd")
    return quality.procedures_per_encounter(_with_enc_type(px, visits))


class MissingEncounter(RuntimeError):
    """Diagnoses or procedures name an encounter that the ENCOUNTER table lacks."""


def encounter_code_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many diagnoses and procedures each encounter has, with its type and provider.

    ENCOUNTER, DIAGNOSIS and PROCEDURES are written first; the job stops if a record lacks its encounter.
    """
    folder = work_dir(spark, "encounter-codes")
    people = numbered_people(spark, read_tables(spark, source_dir, CLAIMS_TABLES), folder)
    ids = people.select(F.col("patient_num").cast("string").alias("patid"), "bene_id")
    visits = cdm_encounter(spark, source_dir, people).join(ids, "patid").drop("patid").withColumnRenamed("bene_id", "patid")
    visits = spark.read.parquet(write_new(visits, f"{folder}/encounter"))
    diagnoses, procedures = (
        spark.read.parquet(write_new(table(spark, source_dir, visits), f"{folder}/{table.__name__}"))
        for table in (cdm_plans.cdm_diagnosis, cdm_plans.cdm_procedures)
    )
    missing = sum(table.where("enc_type IS NULL").count() for table in (diagnoses, procedures))
    if missing:
        raise MissingEncounter(f"{missing} diagnoses and procedures have no row in ENCOUNTER")
    return quality.encounter_code_summary(diagnoses, procedures)


def _encounter_code_counts_sql() -> str:
    records = f"""
SELECT diagnosisid AS id, patid, admit_date AS day, 1 AS dx, CAST(pdx = 'P' AS INTEGER) AS main
FROM ({cdm_plans.CDM_DIAGNOSIS_SQL}) d
UNION ALL SELECT proceduresid, patid, px_date, 0, 0 FROM ({cdm_plans.CDM_PROCEDURES_SQL}) p"""
    return f"""
SELECT CAST(coalesce(s.encounter_num, c.encounter_num) AS VARCHAR) AS encounterid, r.patid, sum(r.dx) AS diagnoses,
       sum(r.main) AS principal, sum(1 - r.dx) AS procedures, min(r.day) AS first_date
FROM ({records}) r
LEFT JOIN ({STAY_ENCOUNTER_NUMBERS_SQL}) s ON r.id LIKE 'IP:%' AND s.medpar_id = split_part(r.id, ':', 2)
LEFT JOIN ({ATTACH_CLAIM_ENCOUNTERS_SQL}) c ON r.id LIKE 'CC:%' AND c.bene_id = r.patid AND c.day = r.day
GROUP BY ALL
"""


# The counts alone: type and provider come from the visit dimension, which has no statement in SQL.
ENCOUNTER_CODE_COUNTS_SQL = _encounter_code_counts_sql()
