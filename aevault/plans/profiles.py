"""Profiles of the raw tables: keys, copies, value domains, orphans and code audits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aevault.operators.checks import code_audit, duplicate_counts, key_counts, orphans, relationship, value_domain

# Natural keys expected to identify the rows of the raw tables.
NATURAL_KEYS = (
    ("vax_reports", ("vaers_id",)),
    ("drug_demo", ("primaryid",)),
    ("drug_lines", ("primaryid", "drug_seq")),
    ("drug_outcomes", ("primaryid", "outc_cod")),
)

# Expected codes of the raw vaccine outcome columns.
EXPECTED_FLAG_CODES = {
    "recovd": ("Y", "N", "U"),
    "birth_defect": ("Y",),
    "died": ("Y",),
    "l_threat": ("Y",),
    "ofc_visit": ("Y",),
    "er_visit": ("Y",),
    "er_ed_visit": ("Y",),
    "hospital": ("Y",),
    "x_stay": ("Y",),
    "disable": ("Y",),
}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def staging_key_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows against distinct natural keys for each raw table with a natural key."""
    return _union(
        [
            key_counts(tables[name], keys).select(
                F.lit(name).alias("table_name"),
                F.lit(",".join(keys)).alias("key_columns"),
                "rows",
                "distinct_keys",
                (F.col("rows") == F.col("distinct_keys")).alias("passed"),
            )
            for name, keys in NATURAL_KEYS
        ]
    )


def duplicate_row_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and repeated rows of each raw table."""
    return _union(
        [
            duplicate_counts(df).select(
                F.lit(name).alias("table_name"),
                "rows",
                "distinct_rows",
                (F.col("rows") - F.col("distinct_rows")).alias("repeated"),
            )
            for name, df in tables.items()
        ]
    )


def event_date_domain(demo: DataFrame) -> DataFrame:
    """Each raw drug event date (null included) with its row count, ascending, null first."""
    return value_domain(demo, "event_dt_num")


def vaccine_orphans(reports: DataFrame, symptoms: DataFrame, doses: DataFrame) -> DataFrame:
    """Symptom and dose report ids absent from the report table, with their row counts.

    Child rows are counted per id first, so the anti join meets one row per id.
    """
    frames = []
    for name, child in (("vax_symptoms", symptoms), ("vax_doses", doses)):
        per_id = child.groupBy("vaers_id").agg(F.count(F.lit(1)).alias("rows"))
        frames.append(orphans(per_id, reports, "vaers_id").select(F.lit(name).alias("table_name"), "vaers_id", "rows"))
    return _union(frames)


def drug_orphans(demo: DataFrame, lines: DataFrame, reactions: DataFrame, outcomes: DataFrame, indications: DataFrame) -> DataFrame:
    """Child keys of the drug tables whose parent version or drug row is missing."""
    frames = []
    for name, child in (("drug_reactions", reactions), ("drug_outcomes", outcomes), ("drug_lines", lines)):
        per_id = child.groupBy("primaryid").agg(F.count(F.lit(1)).alias("rows"))
        frames.append(
            orphans(per_id, demo, "primaryid").select(
                F.lit(name).alias("table_name"), "primaryid", F.lit(None).cast("bigint").alias("seq"), "rows"
            )
        )
    per_key = indications.groupBy("primaryid", "indi_drug_seq").agg(F.count(F.lit(1)).alias("rows"))
    lost = orphans(per_key, lines, {"primaryid": "primaryid", "indi_drug_seq": "drug_seq"})
    frames.append(
        lost.select(F.lit("drug_indications").alias("table_name"), "primaryid", F.col("indi_drug_seq").alias("seq"), "rows")
    )
    return _union(frames)


def flag_code_audit(reports: DataFrame) -> DataFrame:
    """Null, expected and other values of the raw outcome codes, per column."""
    return code_audit(reports, EXPECTED_FLAG_CODES).select(
        F.col("column_name").cast("string"),
        F.col("null_rows").cast("bigint"),
        F.col("expected_rows").cast("bigint"),
        F.col("other_rows").cast("bigint"),
    )


def staging_relationships(reports: DataFrame, symptoms: DataFrame, doses: DataFrame) -> DataFrame:
    """Cardinality and join size of each pair of vaccine staging tables on the report id."""
    pairs = (("vax_reports", reports, "vax_symptoms", symptoms), ("vax_reports", reports, "vax_doses", doses),
             ("vax_symptoms", symptoms, "vax_doses", doses))
    return _union(
        [
            relationship(left.select("vaers_id"), right.select("vaers_id"), "vaers_id").select(
                F.lit(ln).alias("left_table"), F.lit(rn).alias("right_table"), "*"
            )
            for ln, left, rn, right in pairs
        ]
    )


# Reference SQL (DuckDB dialect) over the raw tables, used to test the profiles above.

STAGING_KEY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT table_name, key_columns, rows, distinct_keys, rows = distinct_keys AS passed FROM ("
    f"SELECT '{name}' AS table_name, '{','.join(keys)}' AS key_columns, "
    f"(SELECT count(*) FROM {name}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(keys)} FROM {name} WHERE "
    + " AND ".join(f"{k} IS NOT NULL" for k in keys)
    + ")) AS distinct_keys)"
    for name, keys in NATURAL_KEYS
)

DUPLICATE_ROW_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT table_name, rows, distinct_rows, rows - distinct_rows AS repeated FROM ("
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {name})) AS distinct_rows)"
    for name in ("vax_reports", "vax_symptoms", "vax_doses", "drug_demo", "drug_lines", "drug_reactions",
                 "drug_outcomes", "drug_indications")
)
EVENT_DATE_DOMAIN_SQL = """
SELECT event_dt_num, count(*) AS rows FROM drug_demo GROUP BY event_dt_num ORDER BY event_dt_num ASC NULLS FIRST
"""

VACCINE_ORPHANS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, c.vaers_id, count(*) AS rows FROM {t} c "
    "LEFT JOIN vax_reports r ON c.vaers_id = r.vaers_id WHERE r.vaers_id IS NULL GROUP BY c.vaers_id"
    for t in ("vax_symptoms", "vax_doses")
)

DRUG_ORPHANS_SQL = " UNION ALL ".join(
    [
        f"SELECT '{t}' AS table_name, c.primaryid, CAST(NULL AS BIGINT) AS seq, count(*) AS rows FROM {t} c "
        "WHERE NOT EXISTS (SELECT 1 FROM drug_demo d WHERE d.primaryid = c.primaryid) GROUP BY c.primaryid"
        for t in ("drug_reactions", "drug_outcomes", "drug_lines")
    ]
    + [
        "SELECT 'drug_indications' AS table_name, i.primaryid, i.indi_drug_seq AS seq, count(*) AS rows "
        "FROM drug_indications i WHERE NOT EXISTS (SELECT 1 FROM drug_lines l "
        "WHERE l.primaryid = i.primaryid AND l.drug_seq = i.indi_drug_seq) GROUP BY i.primaryid, i.indi_drug_seq"
    ]
)

FLAG_CODE_AUDIT_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows, "
    f"count(*) FILTER (WHERE {c} IN ({', '.join(repr(x) for x in codes)})) AS expected_rows, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN ({', '.join(repr(x) for x in codes)})) AS other_rows "
    "FROM vax_reports"
    for c, codes in EXPECTED_FLAG_CODES.items()
)


def _relationship_sql(left: str, right: str) -> str:
    return f"""
SELECT left_table, right_table, left_rows, right_rows, left_keys, right_keys,
  CASE WHEN left_keyed = left_keys AND right_keyed = right_keys THEN 'one-to-one'
       WHEN left_keyed = left_keys THEN 'one-to-many'
       WHEN right_keyed = right_keys THEN 'many-to-one'
       ELSE 'many-to-many' END AS kind,
  join_rows
FROM (SELECT '{left}' AS left_table, '{right}' AS right_table,
  (SELECT count(*) FROM {left}) AS left_rows, (SELECT count(*) FROM {right}) AS right_rows,
  (SELECT count(DISTINCT vaers_id) FROM {left}) AS left_keys, (SELECT count(DISTINCT vaers_id) FROM {right}) AS right_keys,
  (SELECT count(vaers_id) FROM {left}) AS left_keyed, (SELECT count(vaers_id) FROM {right}) AS right_keyed,
  (SELECT count(*) FROM {left} l JOIN {right} r ON l.vaers_id = r.vaers_id) AS join_rows)
"""


STAGING_RELATIONSHIPS_SQL = " UNION ALL ".join(
    _relationship_sql(a, b)
    for a, b in (("vax_reports", "vax_symptoms"), ("vax_reports", "vax_doses"), ("vax_symptoms", "vax_doses"))
)
