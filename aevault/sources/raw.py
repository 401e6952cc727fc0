"""Readers for the raw report tables.

Raw tables are read by name from a folder holding one ``<name>.parquet`` per table, or
from CSV files against their declared schema. Reads stay lazy: each query's column
selection and filters reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aevault import schemas
from aevault.functions.dates import report_date


class SchemaMismatch(ValueError):
    """A table's column names or types differ from its declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_glob(root: str, name: str) -> str:
    """A glob matching exactly the table path, whether it is one file or a folder of parts.

    Streaming file sources accept folders and globs but not a single file path; a glob
    that matches only ``<name>.parquet`` serves both layouts.
    """
    return f"{root.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table from ``root`` by name."""
    return spark.read.parquet(table_path(root, name))


def validate_schema(df: DataFrame, ddl: str, table: str = "table") -> DataFrame:
    """Fail unless ``df`` has exactly the declared column names and types, in order."""
    expected = [(n, t) for n, t in schemas.columns(ddl)]
    actual = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    if actual != expected:
        missing = [c for c in expected if c not in actual]
        extra = [c for c in actual if c not in expected]
        raise SchemaMismatch(f"{table}: schema differs from the declared one; missing {missing}, unexpected {extra}")
    return df


def read_csv(
    spark: SparkSession,
    path: str,
    ddl: str | None = None,
    by_name: bool = False,
    ignore_extra: bool = False,
    multi_line: bool = False,
    sep: str = ",",
    null_text: tuple[str, ...] = (),
    optional: tuple[str, ...] = (),
    null_bad_values: bool = False,
) -> DataFrame:
    """Load CSV files with one header row.

    With a declared schema (``ddl``) every field is read as text and converted to its
    declared type. A value that does not convert fails the load when the rows are read;
    with ``null_bad_values`` it becomes null. ``by_name`` matches header names instead of
    positions; a declared column that the header lacks fails the load, unless ``optional``
    names it, and is null then. Without a schema, column types are inferred by
    ``infer_types``. Either way a row with more or fewer fields than the header fails the
    load; with ``ignore_extra`` surplus fields are dropped and short rows filled up. ``multi_line`` reads quoted
    fields that span lines; it makes each file a single split, so it is off by default.
    ``null_text`` lists text values that stand for a missing value (drug report files
    write ``None`` and ``NaN``); they become null before typing.
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        # Leading and trailing spaces are part of the values (names differ by them).
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("sep", sep)
    )
    # All columns are parsed, so that a row of another length is noticed whatever is selected.
    strict = {"mode": "PERMISSIVE" if ignore_extra else "FAILFAST", "columnPruning": False}
    if ddl is None:
        return infer_types(reader.schema(reader.csv(path).schema).options(**strict).csv(path))
    cols = schemas.columns(ddl)

    def text(c):
        return F.when(c.isin(*null_text), F.lit(None).cast("string")).otherwise(c) if null_text else c

    def typed(c, name, type_name):
        value = _typed_value(text(c), type_name)
        if null_bad_values or type_name == "string":
            return value.alias(name)
        bad = F.raise_error(F.concat(F.lit(f"{path}: {name} is not a {type_name}: "), c)).cast(type_name)
        return F.when(text(c).isNotNull() & value.isNull(), bad).otherwise(value).alias(name)

    header = [n for n, _ in cols]
    if by_name:
        header = [c.lower() for c in reader.csv(path).columns]
        missing = [n for n in (n for n, _ in cols) if n not in header and n not in optional]
        if missing:
            raise SchemaMismatch(f"{path}: columns missing from the header: {missing}")
    df = reader.options(**strict).schema(", ".join(f"`{n}` string" for n in header)).csv(path)
    return df.select([typed(F.col(f"`{n}`"), n, t) if n in header else F.lit(None).cast(t).alias(n) for n, t in cols])


def checked_csv(spark: SparkSession, path: str, ddl: str, multi_line: bool = True) -> DataFrame:
    """Rows of CSV files in the declared columns, with what is wrong with each row beside them.

    Columns are matched by header name; one that the header lacks fails at once. Column
    ``__fields`` is the number of fields beyond the header's, negative for a short row, and
    ``__misfit`` names a value that does not fit its column's type (null if all fit).
    """
    reader = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
    )
    header = [c.lower() for c in reader.csv(path).columns]
    missing = [n for n, _ in schemas.columns(ddl) if n not in header]
    if missing:
        raise SchemaMismatch(f"{path}: columns missing from the header: {missing}")
    text = ", ".join(f"`{n}` string" for n in [*header, "__raw"])
    df = reader.option("columnNameOfCorruptRecord", "__raw").option("columnPruning", False).schema(text).csv(path)
    # Only rows of another length keep their raw text; a field is what commas outside quotes part.
    fields = F.size(F.split(F.regexp_replace("__raw", '"[^"]*"', ""), ",")) - len(header)
    typed, misfits = [], []
    for name, kind in schemas.columns(ddl):
        value = F.col(f"`{name}`")
        typed.append(_strict_value(value, kind).alias(name))
        if kind != "string":
            misfits.append(F.when(value.isNotNull() & _strict_value(value, kind).isNull(), F.concat(F.lit(f"{name}: "), value)))
    return df.select(*typed, F.coalesce(fields, F.lit(0)).alias("__fields"), F.coalesce(*misfits, F.lit(None).cast("string")).alias("__misfit"))


def _strict_value(c, type_name: str):
    """A typed value, or null where the text is not wholly one: partial dates and numbers with letters are not."""
    if type_name == "date":
        return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), c.try_cast("date"))
    if type_name == "double":
        return F.when(~c.rlike(r"[dDfF]$"), c.try_cast("double"))
    return _typed_value(c, type_name)


def _as_bigint(c):
    return F.coalesce(c.try_cast("bigint"), F.when(c.try_cast("decimal(38,6)") == c.try_cast("decimal(38,6)").cast("bigint"), c.try_cast("decimal(38,6)").cast("bigint")))


def _as_flag(c):
    return F.when(c == "Y", F.lit(True))


def _as_date(c):
    return F.coalesce(report_date(c), F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(c, "yyyy-MM-dd")))


def _plain_number(c):
    """Digits with at most one point and no leading zeros; codes such as 0012 or 12D are text."""
    return c.rlike(r"^-?((0|[1-9]\d*)(\.\d+)?|\.\d+)$")


# Candidate types tried in order for each text column: the first that converts every
# non-null value wins. Flags hold only 'Y'; dates use the report layouts or ISO.
_CANDIDATES = (
    ("bigint", lambda c: F.when(_plain_number(c), _as_bigint(c))),
    ("double", lambda c: F.when(_plain_number(c), c.try_cast("double"))),
    ("date", _as_date),
    ("boolean", _as_flag),
)


def infer_types(df: DataFrame) -> DataFrame:
    """Convert text columns to the narrowest type that holds every non-null value.

    One aggregate over the table counts, per column and candidate type, the non-null
    values that fail to convert; a column with no failures for a type takes it, and
    text stays text otherwise. Integers written as ``72.0`` count as integers, ``Y`` or
    empty columns become boolean flags and ``11/19/2018`` or ``01-03-19`` dates.
    """
    text = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    if not text:
        return df
    aggs = []
    for name in text:
        c = F.col(f"`{name}`")
        aggs.append(F.count(c).alias(f"{name}__n"))
        for type_name, conv in _CANDIDATES:
            aggs.append(F.count_if(c.isNotNull() & conv(c).isNull()).alias(f"{name}__{type_name}"))
    stats = df.agg(*aggs).first()
    chosen = {}
    for name in text:
        if stats[f"{name}__n"] == 0:
            continue
        for type_name, conv in _CANDIDATES:
            if stats[f"{name}__{type_name}"] == 0:
                chosen[name] = conv
                break
    return df.select(*[(chosen[f.name](F.col(f"`{f.name}`")) if f.name in chosen else F.col(f"`{f.name}`")).alias(f.name) for f in df.schema.fields])


# A raw source: a folder holding one ``<table>.parquet`` per raw table, or the raw tables
# already loaded, by name.
RawSource = str | Mapping[str, DataFrame]


def raw_table(spark: SparkSession, source: RawSource, name: str) -> DataFrame:
    """One raw table from a folder of Parquet tables or from a mapping of loaded tables."""
    return read_raw(spark, source, name) if isinstance(source, str) else source[name]


# Text that drug report files write for a missing value.
DRUG_NULL_TEXT = ("None", "NaN")


def csv_tables(
    spark: SparkSession,
    paths: Mapping[str, str],
    multi_line: bool = False,
    sep: str = ",",
    drug_null_text: tuple[str, ...] = (),
    surplus_fields: tuple[str, ...] = (),
    optional: tuple[str, ...] = (),
    null_bad_values: bool = False,
) -> dict[str, DataFrame]:
    """Raw tables loaded from CSV files (``name -> path``) against their declared schemas.

    Columns are matched by header name, case-insensitively, in any order. A missing column,
    a row with more or fewer fields than the header, and a value that does not convert fail
    the load, unless ``optional`` names the column, ``surplus_fields`` names the table or
    ``null_bad_values`` is set. ``drug_null_text`` (for files
    that write missing values as text, ``DRUG_NULL_TEXT``) reads those values as null in
    the drug tables only; vaccine free text keeps them, since there they are words. By
    default every value is kept as written.
    """
    return {
        name: read_csv(
            spark,
            path,
            schemas.RAW_TABLES[name],
            by_name=True,
            multi_line=multi_line,
            sep=sep,
            null_text=drug_null_text if name.startswith("drug_") else (),
            ignore_extra=name in surplus_fields,
            optional=optional,
            null_bad_values=null_bad_values,
        )
        for name, path in paths.items()
    }


def read_table(spark: SparkSession, name_or_sql: str, limit: int | None = None) -> DataFrame:
    """A catalog table, or the result of a query, optionally capped for a trial run."""
    text = name_or_sql.strip()
    df = spark.sql(text) if text.lower().startswith(("select", "with")) else spark.table(text)
    return df if limit is None else df.limit(limit)


def _typed_value(c, type_name: str):
    if type_name == "bigint":
        # Integer columns may be written as "72.0"; go through decimal so such values survive.
        return _as_bigint(c)
    if type_name == "string":
        return c
    return c.try_cast(type_name)


@dataclass(frozen=True)
class VaccineRaw:
    """The three raw vaccine tables."""

    reports: DataFrame
    symptoms: DataFrame
    doses: DataFrame


@dataclass(frozen=True)
class DrugRaw:
    """The five raw drug tables."""

    demo: DataFrame
    lines: DataFrame
    reactions: DataFrame
    outcomes: DataFrame
    indications: DataFrame


def vaccine_tables(spark: SparkSession, root: str) -> VaccineRaw:
    return VaccineRaw(
        read_raw(spark, root, "vax_reports"),
        read_raw(spark, root, "vax_symptoms"),
        read_raw(spark, root, "vax_doses"),
    )


def drug_tables(spark: SparkSession, root: str) -> DrugRaw:
    return DrugRaw(
        read_raw(spark, root, "drug_demo"),
        read_raw(spark, root, "drug_lines"),
        read_raw(spark, root, "drug_reactions"),
        read_raw(spark, root, "drug_outcomes"),
        read_raw(spark, root, "drug_indications"),
    )
