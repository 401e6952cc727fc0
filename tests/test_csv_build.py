"""Both warehouses built from CSV copies of the raw tables equal the builds from Parquet."""

from __future__ import annotations

from aevault import schemas
from aevault.plans import jobs
from aevault.sources.raw import csv_tables, read_raw
from tests.helpers import rows_of


def test_builds_from_csv_equal_builds_from_parquet(spark, small_root, tmp_path):
    paths = {}
    for name in schemas.RAW_TABLES:
        path = str(tmp_path / "csv" / name)
        writer = read_raw(spark, small_root, name).write.option("header", True).option("escape", '"')
        writer = writer.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        writer.csv(path)
        paths[name] = path
    tables = csv_tables(spark, paths)
    for name in schemas.RAW_TABLES:
        assert rows_of(tables[name]) == rows_of(read_raw(spark, small_root, name)), name

    base = str(tmp_path / "wh")
    builds = [
        (jobs.build_vaccine_warehouse, jobs.VACCINE_KEYS, "vax"),
        (jobs.build_drug_warehouse, jobs.DRUG_KEYS, "drug"),
    ]
    for build, table_names, tag in builds:
        from_parquet = jobs.Layers(f"p_{tag}_staging", f"p_{tag}_warehouse", base)
        from_csv = jobs.Layers(f"c_{tag}_staging", f"c_{tag}_warehouse", base)
        report_p = rows_of(build(spark, small_root, from_parquet))
        report_c = rows_of(build(spark, tables, from_csv))
        assert report_c == report_p
        for t in table_names:
            assert rows_of(spark.table(f"{from_csv.warehouse}.{t}")) == rows_of(spark.table(f"{from_parquet.warehouse}.{t}")), t
