"""CSV loads against declared schemas, type inference, table reads and writes."""

from __future__ import annotations

import datetime as dt

import pytest

from aevault import schemas
from aevault.sources.raw import SchemaMismatch, csv_tables, read_csv, read_table, validate_schema
from aevault.sources.sinks import create_namespace, publish_view, replace_table, snapshot, write_to_schema


def _write(path, text):
    path.write_text(text)
    return str(path)


def test_csv_inference_reads_flags_dates_and_integers(spark, tmp_path):
    # Made-up report rows written for the test.
    csv = _write(tmp_path / "events.csv", "VAERS_ID,DIED,RECVDATE,AGE,NOTE\n1,Y,11/19/2018,72.0,None\n2,,01-03-19,5,text\n")
    df = read_csv(spark, csv)
    assert dict(df.dtypes) == {"VAERS_ID": "bigint", "DIED": "boolean", "RECVDATE": "date", "AGE": "bigint", "NOTE": "string"}
    rows = df.orderBy("VAERS_ID").collect()
    assert (rows[0].DIED, rows[0].RECVDATE, rows[0].AGE) == (True, dt.date(2018, 11, 19), 72)
    assert (rows[1].DIED, rows[1].RECVDATE, rows[1].AGE) == (None, dt.date(2019, 1, 3), 5)


def test_csv_declared_schema_by_position_and_by_name(spark, tmp_path):
    csv = _write(tmp_path / "outcome.csv", "primaryid,caseid,outc_cod\n101,10,DE\n102.0,10,HO\nx,10,OT\n")
    df = read_csv(spark, csv, schemas.DRUG_OUTCOMES, null_bad_values=True)
    assert df.dtypes == [("primaryid", "bigint"), ("caseid", "bigint"), ("outc_cod", "string")]
    assert [r.primaryid for r in df.collect()] == [101, 102, None]
    reordered = _write(tmp_path / "outcome2.csv", "OUTC_COD,PRIMARYID\nDE,101\n")
    named = read_csv(spark, reordered, schemas.DRUG_OUTCOMES, by_name=True, optional=("caseid",)).collect()
    assert [tuple(r) for r in named] == [(101, None, "DE")]


@pytest.mark.parametrize(
    "text",
    [
        "primaryid,caseid,outc_cod\nabc,10,DE\n",
        "primaryid,caseid,outc_cod\n101,10,DE,more\n",
        "primaryid,caseid,outc_cod\n101,10\n",
        "caseid,outc_cod\n10,DE\n",
    ],
    ids=["bad value", "surplus field", "short row", "missing column"],
)
def test_csv_tables_refuse_damaged_files(spark, tmp_path, text):
    # Deliberately damaged outcome rows, made up for the test.
    path = _write(tmp_path / "outcome.csv", text)
    with pytest.raises(Exception):
        csv_tables(spark, {"drug_outcomes": path})["drug_outcomes"].collect()


def test_inference_keeps_codes_as_text(spark, tmp_path):
    df = read_csv(spark, _write(tmp_path / "codes.csv", "a,b,c,d\n12D,0012,7,0.5\n7F,0100,12,12\n"))
    assert [t for _, t in df.dtypes] == ["string", "string", "bigint", "double"]


def test_a_table_is_written_over_the_files_of_a_stopped_write(spark, tmp_path):
    create_namespace(spark, "t_rerun", str(tmp_path))
    left = tmp_path / "t_rerun.db" / "numbers"
    left.mkdir(parents=True)
    (left / "part-0.parquet").write_text("left by a stopped write, made up for the test")
    assert replace_table(spark.range(3), "t_rerun.numbers").count() == 3
    assert replace_table(spark.range(2), "t_rerun.numbers").count() == 2
    assert replace_table(spark.range(4), "t_rerun.numbers", "id", 2).count() == 4


def test_csv_surplus_fields_fail_strict_loads_and_are_dropped_when_allowed(spark, tmp_path):
    header = ",".join(schemas.column_names(schemas.VAX_SYMPTOMS))
    csv = _write(tmp_path / "symptoms.csv", header + "\n7,Nausea,21.0,,,,,,,,,extra\n")
    kept = read_csv(spark, csv, schemas.VAX_SYMPTOMS, ignore_extra=True).collect()
    assert len(kept) == 1 and len(kept[0]) == 11 and kept[0].symptom1 == "Nausea"
    with pytest.raises(Exception):
        read_csv(spark, csv, schemas.VAX_SYMPTOMS).collect()


def test_schema_validation_names_the_difference(spark):
    df = spark.createDataFrame([(1, "DE")], "primaryid bigint, outc_cod string")
    with pytest.raises(SchemaMismatch, match="caseid"):
        validate_schema(df, schemas.DRUG_OUTCOMES, "drug_outcomes")


def test_tables_views_and_snapshots(spark, tmp_path):
    create_namespace(spark, "t_sources", str(tmp_path))
    df = spark.createDataFrame([(1, None, "DE"), (2, 20, None)], "primaryid bigint, caseid bigint, outc_cod string")
    stored = write_to_schema(df, "t_sources.outcome", schemas.DRUG_OUTCOMES)
    assert stored.count() == 2
    replace_table(df.limit(1), "t_sources.outcome")
    assert read_table(spark, "t_sources.outcome").count() == 1
    publish_view(spark, "t_sources.v", "SELECT outc_cod FROM t_sources.outcome")
    assert read_table(spark, "SELECT * FROM t_sources.v").count() == 1
    assert read_table(spark, "t_sources.outcome", limit=0).count() == 0
    path = snapshot(df, str(tmp_path / "snaps"), "run1", "0_input")
    lines = sorted(spark.read.text(path).collect())
    assert any('"caseid":null' in r.value for r in lines)


def test_drug_csv_text_nulls_and_decimal_integers(spark, tmp_path):
    from aevault.sources.raw import DRUG_NULL_TEXT

    # Made-up drug report rows in the delivered style: tab separated, None and NaN for missing values.
    header = "primaryid\tcaseid\tcaseversion\ti_f_code\tevent_dt\tevent_dt_num\tage\tage_cod\twt\tmfr_sndr"
    rows = ["151278151\t15127815\t1\tI\t20170815.0\t2017-08-15\t72.0\tYR\tNaN\tNone", "151320861\t15132086\t1\tI\tNaN\tNone\tNaN\tNone\t80.5\tACME"]
    demo = _write(tmp_path / "demo.txt", "\n".join([header, *rows]) + "\n")
    notes = _write(tmp_path / "reports.txt", "VAERS_ID\tCUR_ILL\n1\tNone\n")
    short = tuple(c for table in ("drug_demo", "vax_reports") for c in schemas.column_names(schemas.RAW_TABLES[table]))
    loaded = csv_tables(spark, {"drug_demo": demo, "vax_reports": notes}, sep="\t", drug_null_text=DRUG_NULL_TEXT, optional=short)
    kept = csv_tables(spark, {"drug_demo": demo}, sep="\t", optional=short, null_bad_values=True)["drug_demo"].orderBy("primaryid").first()
    assert kept.mfr_sndr == "None"
    d = loaded["drug_demo"].orderBy("primaryid").collect()
    assert (d[0].event_dt, d[0].event_dt_num, d[0].age, d[0].wt, d[0].mfr_sndr) == (20170815, dt.date(2017, 8, 15), 72, None, None)
    assert (d[1].event_dt, d[1].event_dt_num, d[1].age, d[1].age_cod, d[1].wt) == (None, None, None, None, 80.5)
    assert loaded["vax_reports"].first().cur_ill == "None"
