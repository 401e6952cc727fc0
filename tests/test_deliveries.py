"""Merged deliveries and loaded report files, on rows and files made up for the tests."""

from __future__ import annotations

import pytest

from aevault import schemas
from aevault.plans import jobs
from aevault.sources.raw import read_csv
from tests.builders import raw
from tests.helpers import rows_of

CHILD = {"drug_lines": "drugname", "drug_reactions": "pt", "drug_outcomes": "outc_cod", "drug_indications": "indi_pt"}


def _delivery(spark, versions: dict[int, str], orphans=()):
    """Two copies of each version's demographic row and one row of it in each other table."""
    demo = [{"primaryid": v, "caseid": v // 10, "sex": s} for v, s in versions.items() for _ in range(2)]
    rows = [{"primaryid": v, "text": s} for v, s in [*versions.items(), *orphans]]
    children = {t: raw(spark, t, [{"primaryid": r["primaryid"], c: r["text"]} for r in rows]) for t, c in CHILD.items()}
    return {"drug_demo": raw(spark, "drug_demo", demo), **children}


@pytest.fixture
def layers(spark, tmp_path):
    name = f"delivery_{tmp_path.name}".replace("-", "_")
    return jobs.Layers(name, name, str(tmp_path))


def _stored(spark, layers):
    return {n: rows_of(spark.table(f"{layers.staging}.{short}")) for n, short in jobs.DRUG_STAGING.items()}


def _reports(spark, versions: dict[int, str], copies: int = 2):
    """Reports of two drugs, whose sender, second drug and reaction are named by the given text."""
    demo = [{"primaryid": v, "caseid": v // 10, "mfr_sndr": s, "age": 40, "age_cod": "YR"} for v, s in versions.items() for _ in range(2)]
    lines = [{"primaryid": v, "drug_seq": q, "drugname": d, "prod_ai": d} for v, s in versions.items() for q, d in ((1, "BASE"), (2, s))]
    indications = [{"primaryid": v, "indi_drug_seq": q, "indi_pt": "Pain"} for v in versions for q in (1, 2, *[99] * copies)]
    return {
        "drug_demo": raw(spark, "drug_demo", demo),
        "drug_lines": raw(spark, "drug_lines", lines),
        "drug_reactions": raw(spark, "drug_reactions", [{"primaryid": v, "pt": s} for v, s in versions.items()]),
        "drug_outcomes": raw(spark, "drug_outcomes", [{"primaryid": v, "outc_cod": "DE"} for v in versions if v % 20 > 10]),
        "drug_indications": raw(spark, "drug_indications", indications),
    }


def _warehouse(spark, layers):
    return {n: spark.table(f"{layers.warehouse}.{n}") for n in jobs.DRUG_KEYS}


def _named(tables):
    """The rows of each table by key, with the keys of other tables replaced by the rows that they name."""
    held = {n: [r.asDict() for r in t.collect()] for n, t in tables.items()}
    rows = {n: {r[jobs.DRUG_KEYS[n]]: r for r in held[n]} for n in held}
    for r in held["drug_case"]:
        r["manu_id"] = rows["drug_maker"][r["manu_id"]]["drug_manu"]
    for r in held["drug_admin"]:
        r["drug_id"] = r["drug_id"] and rows["drug_name_dim"][r["drug_id"]]["drug_name"]
        r["ingredient_id"] = rows["drug_ingredient_dim"][r["ingredient_id"]]["active_ingredient"]
    for r in held["drug_diagnosis"]:
        drug = rows["drug_admin"].get(r["admin_id"])
        r["admin_id"] = drug and (drug["case_id"], drug["drug_seq"])
    keys = {"manu_id", "patient_id", "event_id", "drug_id", "ingredient_id", "admin_id", "reaction_id", "diagnosis_id"}
    return {n: sorted((r[k], repr({c: v for c, v in r.items() if c != k or k not in keys})) for r in held[n]) for n, k in jobs.DRUG_KEYS.items()}


def _values(named):
    return {n: sorted(v for _, v in rows) for n, rows in named.items()}


SYMPTOMS = ",".join(schemas.column_names(schemas.VAX_SYMPTOMS))
DOSES = ",".join(schemas.column_names(schemas.VAX_DOSES)).upper()


def _files(tmp_path, symptoms: str, doses: str) -> dict[str, str]:
    (tmp_path / "symptoms.csv").write_bytes(symptoms.encode())
    (tmp_path / "doses.csv").write_bytes(doses.encode())
    return {"vax_symptoms": str(tmp_path / "symptoms.csv"), "vax_doses": str(tmp_path / "doses.csv")}


GOOD_SYMPTOMS = f'{SYMPTOMS}\n1,"Pain, ""sharp""\nand long",21.1,,,,,,,,,\n1,"""a,b"",c",21.1,,,,,,,,\n'
GOOD_DOSES = f"{DOSES}\n1,FLU4, MAKER ,0012,1,IM,LA,Näme\n"


def test_loads_without_a_schema_keep_every_field(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text("a,b\n1,.5\n3,2.25\n")
    assert read_csv(spark, str(path)).dtypes == [("a", "bigint"), ("b", "double")]
    for row in ("3,4,5", "6"):
        path.write_text(f"a,b\n1,2\n{row}\n")
        with pytest.raises(Exception, match="MALFORMED|Malformed"):
            read_csv(spark, str(path)).collect()
        assert read_csv(spark, str(path), ignore_extra=True).count() == 2
