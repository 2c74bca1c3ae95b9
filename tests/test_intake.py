"""Delivery files taken as they land: every row once, across restarts."""

from pyspark.sql import functions as F

from carelake.sources.store import write_new
from carelake.sources.tables import read_table
from carelake.streaming.intake import intake_deliveries


def test_intake_takes_each_file_once(spark, sf0001, tmp_path):
    claims = read_table(spark, sf0001, "carrier_claims")
    years = sorted(r[0] for r in claims.select(F.year("extract_dt")).distinct().collect())
    schema = claims.drop("extract_dt").schema
    landing, table, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")

    def land(y):
        write_new(claims.where(F.year("extract_dt") == y).drop("extract_dt"), f"{landing}/carrier_claims_{y}")

    for y in years[:2]:
        land(y)
    intake_deliveries(spark, landing, "carrier_claims", schema, table, ckpt).awaitTermination()
    for y in years[2:]:
        land(y)
    intake_deliveries(spark, landing, "carrier_claims", schema, table, ckpt).awaitTermination()
    intake_deliveries(spark, landing, "carrier_claims", schema, table, ckpt).awaitTermination()
    got = spark.read.parquet(table)
    assert got.count() == claims.count()
    assert got.select(*claims.columns).exceptAll(claims).count() == 0
