"""The end-to-end claims job: delivery to de-identified tables, facts, dimensions, CDM tables and reports.

Every stage reads what the previous stage wrote: the released tables are a source folder of their own, so
no identified value reaches the Common Data Model, and each stage can be re-run from its inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators import enrollment as enr
from carelake.operators import quality
from carelake.plans import cdm, deliveries, enrollment, reports, warehouse
from carelake.plans import deid as deid_plans
from carelake.session import work_dir
from carelake.sources.store import write_new
from carelake.sources.tables import CLAIMS_TABLES, REFERENCE_TABLES, read_table, read_tables, table_path


class AuditFailed(RuntimeError):
    """The released delivery shows someone older than the age limit."""


def released_patients(tables: dict[str, DataFrame]) -> DataFrame:
    """In released tables the person id is already the pseudonym: ``bene_id -> patient_num`` is a cast."""
    ids = None
    for name in CLAIMS_TABLES:
        if "bene_id" in tables[name].columns:
            part = tables[name].select("bene_id")
            ids = part if ids is None else ids.unionByName(part)
    return ids.where(F.col("bene_id").isNotNull()).distinct().select(
        "bene_id", F.col("bene_id").cast("long").alias("patient_num")
    )


CDM_TABLES = ("DEMOGRAPHIC", "ENCOUNTER", "DIAGNOSIS", "PROCEDURES", "DISPENSING", "DEATH", "ENROLLMENT")


def release_delivery(spark: SparkSession, source_dir: str, folder: str) -> str:
    """De-identify a delivery into ``folder`` and return the folder of released tables, terminology included.

    Stops when the age audit fails, before anything is built from the released tables.
    """
    failed = deid_plans.deidentify_delivery(spark, source_dir, folder).where(~F.col("ok")).count()
    if failed:
        raise AuditFailed(f"{failed} de-identification checks failed; nothing was published")
    released = f"{folder}/released"
    for name in REFERENCE_TABLES:
        write_new(read_table(spark, source_dir, name), table_path(released, name))
    return released


def publish_cdm(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """De-identify a delivery and publish its Common Data Model tables; returns the publishing report.

    All tables are built from the released ones, so they share people's pseudonyms and shifted dates. Stops, before
    any table is built, when the de-identification audit fails.
    """
    out = (out_dir or work_dir(spark, "published")).rstrip("/")
    released = release_delivery(spark, source_dir, f"{out}/deid")
    tables = read_tables(spark, released, CLAIMS_TABLES)
    patients = released_patients(tables)
    shifts = spark.read.parquet(f"{out}/deid/maps/bene_map").select(
        F.col("bene_id_deid").cast("string").alias("bene_id"), "date_shift_days"
    )
    spans = enrollment.medical_enrollment_spans(spark, released).unionByName(
        enrollment.drug_enrollment_spans(spark, released)
    )
    visits = spark.read.parquet(write_new(warehouse.cdm_encounter(spark, released, patients), f"{out}/visits"))
    cdm_tables = {
        "DEMOGRAPHIC": cdm.cdm_demographic(spark, released),
        "ENCOUNTER": visits,
        "DIAGNOSIS": cdm.cdm_diagnosis(spark, released, visits),
        "PROCEDURES": cdm.cdm_procedures(spark, released, visits),
        "DISPENSING": cdm.cdm_dispensing(spark, released),
        "DEATH": cdm.cdm_death(spark, released),
        "ENROLLMENT": enr.shift_enrollment(spans, shifts),
    }
    return deliveries.publish_tables(spark, cdm_tables, f"{out}/cdm")


def claims_to_cdm(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the whole claims job; returns one row per published table and exported report."""
    out = (out_dir or work_dir(spark, "claims-to-cdm")).rstrip("/")
    published = publish_cdm(spark, source_dir, out)
    current = {name: spark.read.parquet(_current(spark, f"{out}/cdm/{name.lower()}")) for name in CDM_TABLES}
    report_tables = {
        "demographic_summary": quality.demographic_summary(current["DEMOGRAPHIC"], reports.AS_OF),
        "encounters_by_type": quality.encounters_by_type(current["ENCOUNTER"]),
        "dispensing_trend": quality.dispensing_trend(current["DISPENSING"]),
        "enrollment_profile": quality.table_profile(current["ENROLLMENT"], "enrollment", "enr_start_date",
                                                    "discrete"),
        "death_profile": quality.table_profile(current["DEATH"], "death", "death_date", "continuous"),
    }
    exported = []
    for name, df in report_tables.items():
        path = deliveries.export_report(df, f"{out}/reports/{name}")
        n = spark.read.option("header", "true").csv(path).count()
        exported.append((f"report:{name}", n, n, True))
    return published.unionByName(
        spark.createDataFrame(exported, "table_name string, rows bigint, published_rows bigint, ok boolean")
    )


def _current(spark, dest):
    from carelake.sources.store import current_version

    return current_version(spark, dest)
