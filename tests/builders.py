"""Builders of small raw tables for tests: every declared column, unset ones null.

The report rows the tests build are made up for the tests.
"""

from __future__ import annotations

from aevault import schemas


def raw(spark, table: str, rows: list[dict]):
    ddl = schemas.RAW_TABLES[table]
    names = schemas.column_names(ddl)
    unknown = {k for r in rows for k in r} - set(names)
    assert not unknown, unknown
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schemas.struct(ddl))
