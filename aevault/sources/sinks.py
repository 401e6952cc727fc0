"""Sinks: namespaces, tables, declared-schema writes, views and row snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from aevault import schemas
from aevault.sources.raw import validate_schema


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create a warehouse layer (catalog database) if it does not exist."""
    where = f" LOCATION '{location.rstrip('/')}/{name}.db'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")
    return name


def replace_table(df: DataFrame, name: str, bucket_by: str | None = None, buckets: int | None = None) -> DataFrame:
    """Write ``df`` as the rows of table ``name``, replacing earlier ones, and return the stored table.

    The table keeps its folder in the namespace. Files that a stopped write left there are
    overwritten, so a job can run again after it. Only a change of columns or bucketing
    creates the table anew. Reading the stored table back cuts the lineage, so later steps
    start from the files and not from a recomputation of everything before. With
    ``bucket_by``, rows are hash-bucketed on that column into ``buckets`` files (one per
    bucket), so later joins and aggregations on it between tables with the same bucketing
    need no shuffle.
    """
    spark = df.sparkSession
    n = (buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))) if bucket_by else 0
    if bucket_by:
        df = df.repartition(n, bucket_by)
    if spark.catalog.tableExists(name) and _shape(spark, name) != ([(f.name, f.dataType) for f in df.schema], n, bucket_by):
        spark.sql(f"DROP TABLE {name}")
    if not spark.catalog.tableExists(name):
        *namespace, short = name.replace("`", "").split(".")
        folder = spark.catalog.getDatabase(namespace[0] if namespace else spark.catalog.currentDatabase()).locationUri
        _create(spark, name, df.schema, f"{folder.rstrip('/')}/{short}", n, bucket_by)
    df.write.insertInto(name, overwrite=True)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _create(spark: SparkSession, name: str, schema: StructType, folder: str, buckets: int = 0, bucket_by: str | None = None) -> None:
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    clustered = f" CLUSTERED BY (`{bucket_by}`) SORTED BY (`{bucket_by}`) INTO {buckets} BUCKETS" if bucket_by else ""
    spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet{clustered} LOCATION '{folder}'")


def attach_table(spark: SparkSession, name: str, ddl: str) -> None:
    """Make table ``name`` known to this catalog if it is not, with the rows that its folder holds already."""
    if not spark.catalog.tableExists(name):
        namespace, short = name.replace("`", "").split(".")
        folder = spark.catalog.getDatabase(namespace).locationUri.rstrip("/")
        spark.sql(f"CREATE TABLE {name} ({ddl}) USING parquet LOCATION '{folder}/{short}'")


def write_beside(df: DataFrame, name: str) -> str:
    """Write ``df`` into the spare folder of table ``name`` and return that folder.

    A table has two folders in its namespace and shows one of them. Its rows stay as they
    are, and ``df`` may read them, until ``show_folder`` turns the table to the new rows.
    """
    folder = _other_folder(df.sparkSession, name)
    df.write.mode("overwrite").parquet(folder)
    return folder


def _other_folder(spark: SparkSession, name: str) -> str:
    """The folder of table ``name`` that it does not show."""
    *namespace, short = name.replace("`", "").split(".")
    base = spark.catalog.getDatabase(namespace[0] if namespace else spark.catalog.currentDatabase()).locationUri.rstrip("/")
    shown = _about(spark, name)["Location"].rstrip("/") if spark.catalog.tableExists(name) else ""
    return f"{base}/{short}" if shown.endswith(f"/{short}__spare") else f"{base}/{short}__spare"


def write_beside_in_buckets(df: DataFrame, name: str) -> str:
    """``write_beside`` for a stored table whose bucketing, if it has any, the new rows keep."""
    spark = df.sparkSession
    _, buckets, column = _shape(spark, name)
    if not column:
        return write_beside(df, name)
    folder = _other_folder(spark, name)
    writing = f"{name.rstrip('`')}__writing`"
    spark.sql(f"DROP TABLE IF EXISTS {writing}")
    _create(spark, writing, df.schema, folder, buckets, column)
    df.repartition(buckets, column).write.insertInto(writing, overwrite=True)
    spark.sql(f"DROP TABLE {writing}")
    return folder


def turn_to(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Let a stored table show the rows in ``folder``, with its columns and bucketing: one change of the catalog."""
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def show_folder(spark: SparkSession, name: str, folder: str, ddl: str) -> DataFrame:
    """Let table ``name``, with the declared columns, show the rows in ``folder``: one change of the catalog."""
    declared = [(f.name, f.dataType) for f in schemas.struct(ddl)]
    if spark.catalog.tableExists(name) and _shape(spark, name) != (declared, 0, None):
        spark.sql(f"DROP TABLE {name}")
    if not spark.catalog.tableExists(name):
        _create(spark, name, schemas.struct(ddl), folder)
    return turn_to(spark, name, folder)


def _about(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}


def _shape(spark: SparkSession, name: str) -> tuple[list, int, str | None]:
    """Columns, number of buckets and bucket column of a stored table."""
    about = _about(spark, name)
    column = about.get("Bucket Columns", "").strip("[]`") or None
    return [(f.name, f.dataType) for f in spark.table(name).schema], int(about.get("Num Buckets", 0)), column


def write_to_schema(df: DataFrame, name: str, ddl: str, bucket_by: str | None = None, buckets: int | None = None) -> DataFrame:
    """Write ``df`` to table ``name`` with exactly the declared columns and types.

    Names and types are checked first; a mismatch fails before anything is written.
    The table is created if missing and its rows are replaced if present.
    """
    validate_schema(df, ddl, name)
    return replace_table(df.to(schemas.struct(ddl)), name, bucket_by, buckets)


def publish_view(spark: SparkSession, name: str, query: str) -> str:
    """Create or replace a stored view; ``query`` must read stored tables only."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    return name


def run_id(now: dt.datetime | None = None) -> str:
    """A folder name for one run, from the run's start time (UTC)."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.strftime("%Y%m%dT%H%M%S%fZ")


def snapshot(df: DataFrame, root: str, run: str, stage: str) -> str:
    """Write the rows of ``df`` as JSON text under ``root/run/stage``, nulls kept."""
    path = f"{root.rstrip('/')}/{run}/{stage}"
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path
