import math
import re

import pandas as pd
import pytest
from carelake.plans import pipeline
from carelake.sources import delivery as dlv
from carelake.sources import sheets
from carelake.sources.store import read_current


def _expected_types(df: pd.DataFrame):
    df = df.rename(columns=lambda c: c.strip().lower().replace(" ", "_"))
    df = df.apply(lambda s: s.map(lambda v: None if v is None or str(v).strip() == "" else str(v).strip()))
    df = df[df.notna().any(axis=1)]
    header = df.apply(lambda r: all(v is None or v.lower().replace(" ", "_") == c for c, v in r.items()), axis=1)
    df = df[~header]
    out = {}
    for c in df.columns:
        vals = [v for v in df[c] if v is not None]

        def is_num(v):
            try:
                float(v)
            except ValueError:
                return False
            return not re.match(r"^0[0-9]", v)

        if vals and all(re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v) for v in vals):
            out[c] = ("date", None, len(vals))
        elif vals and all(is_num(v) for v in vals):
            out[c] = ("number", None, len(vals))
        else:
            longest = max((len(v) for v in vals), default=0)
            out[c] = ("text", 2 ** math.ceil(math.log2(longest + 8)), len(vals))
    return out


def test_zero_padded_codes_stay_text(spark):
    raw = spark.createDataFrame([(" 01 ", "1", "2015-01-02"), ("02", "2.5", ""), ("", "", None)],
                                "Code string, `Code Value` string, Seen string")
    types = {r.column_name: (r.column_type, r.width) for r in sheets.column_types(sheets.clean_sheet(raw)).collect()}
    assert types == {"code": ("text", 16), "code_value": ("number", None), "seen": ("date", None)}


def test_table_name_rule():
    assert dlv.table_name_of("/x/bcarrier_claims_k_res000050354_req005900_2011.csv") == "bcarrier_claims_k"
    assert dlv.table_name_of("maxdata_ps_2014") == "maxdata_ps"
    assert dlv.table_name_of("pde_file_2012.dat") == "pde"


def test_rejects_and_line_numbers_come_from_one_scan(spark, tmp_path):
    # Made-up lines: in one file each third is broken, one has blank and short lines, one is empty and one all broken.
    lines = {
        "a": [f"{i:4}2015010{1 + i % 9}" if i % 3 else "   x20150101" for i in range(300)],
        "b": ["", "   7", "   8        ", "    20151340", "   9 20150101"], "c": [], "d": ["?"] * 3,
    }
    for name, text in lines.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in text))
    layout = dlv.layout_from_rows([("n", "NUM", 4), ("day", "DATE", 8)])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
    try:
        rows, rejects = dlv.read_fixed_width(spark, [str(tmp_path / name) for name in lines], layout)
        assert rejects.inputFiles() == []
        assert rows.count() == 200 + 3
        found = sorted((r.file_name[-1], r.line_no, r.line) for r in rejects.collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    bad = {"a": range(1, 301, 3), "b": (4, 5), "d": (1, 2, 3)}
    assert found == [(name, n, lines[name][n - 1]) for name in bad for n in bad[name]]


def test_fields_are_typed_once_to_check_a_line_and_once_to_load_it(spark, tmp_path):
    # Made-up lines with an empty number, an empty text and a number that can't be read.
    (tmp_path / "in").write_text("  12abc\n    abc\n   7\n  x abc\n")
    rows, _ = dlv.read_fixed_width(spark, [str(tmp_path / "in")], dlv.layout_from_rows([("n", "NUM", 4), ("name", "CHAR", 3)]))
    assert sorted(map(tuple, rows.collect()), key=str) == [(12, "abc"), (7, None), (None, "abc")]
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    # A number is typed twice and its text looked at once more where there is none; texts are only loaded.
    assert (plan.count("try_cast("), plan.count("rtrim(")) == (2, 3 + 2)


def test_published_tables_join(spark, sf0001, tmp_path):
    rows = {r.table_name: r for r in pipeline.publish_cdm(spark, sf0001, str(tmp_path)).collect()}
    people = read_current(spark, f"{tmp_path}/cdm/demographic").select("patid")
    for name in set(rows) - {"DEMOGRAPHIC"}:
        table = read_current(spark, f"{tmp_path}/cdm/{name.lower()}").where("patid is not null")
        assert table.count() > 0 and table.join(people, "patid", "left_anti").count() == 0, name
    visits = read_current(spark, f"{tmp_path}/cdm/encounter").select("encounterid", "patid", "enc_type")
    for name, key in (("diagnosis", "diagnosisid"), ("procedures", "proceduresid")):
        table = read_current(spark, f"{tmp_path}/cdm/{name}")
        # Physician claims without a place or type of service make no visit; every stay does.
        linked = table.where("encounterid is not null")
        assert linked.count() > 0 and linked.join(visits, visits.columns, "left_anti").count() == 0, name
        assert table.where(f"{key} like 'IP:%' and encounterid is null").count() == 0
    assert set(rows) == {"DEMOGRAPHIC", "ENCOUNTER", "DIAGNOSIS", "PROCEDURES", "DISPENSING", "DEATH", "ENROLLMENT"}
    assert all(r.ok and r.rows == r.published_rows for r in rows.values())


def test_folder_of_a_file_is_cut_without_a_pattern(spark, capsys):
    # A pattern is matched anew for every row of a delivery and took most of the time.
    files = spark.createDataFrame([("file:/in/carrier_lines_2013/part-0.parquet",), ("file:/in/a b/x",)], "path string")
    folders = files.select(dlv.folder_of(files.path).alias("folder"))
    assert [r.folder for r in folders.collect()] == ["carrier_lines_2013", "a b"]
    folders.explain()
    assert "regexp" not in capsys.readouterr().out
