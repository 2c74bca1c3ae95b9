"""Named tables in a folder of Parquet files.

A source folder holds one Parquet dataset per table, ``<folder>/<name>.parquet`` (a file or a directory of
part files). Claims tables keep their delivery column names; site tables their warehouse names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The six claims tables of a delivery, and the site extracts.
CLAIMS_TABLES = (
    "bene_summary",
    "medicaid_summary",
    "inpatient_stays",
    "carrier_claims",
    "carrier_lines",
    "drug_events",
)
SITE_TABLES = ("site_patients", "site_crosswalk", "site_visits", "site_facts")
REFERENCE_TABLES = ("ontology_terms", "code_map")


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one named table from a source folder."""
    return spark.read.parquet(table_path(source_dir, name))


def read_tables(spark: SparkSession, source_dir: str, names=CLAIMS_TABLES) -> dict[str, DataFrame]:
    """Read several named tables; returns ``{name: DataFrame}``."""
    return {name: read_table(spark, source_dir, name) for name in names}
