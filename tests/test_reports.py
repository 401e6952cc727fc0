"""Reports and comparisons on small raw tables built here."""

from __future__ import annotations

import datetime as dt

from aevault.plans import cross, drug, reports, vaccine
from tests.builders import raw


def _report(i, **kw):
    base = {"vaers_id": i, "recvdate": "01/02/2018", "sex": "F", "form_vers": 2}
    base.update(kw)
    return base


def test_deaths_by_vaccine_keeps_more_than_five_with_a_known_age(spark):
    rows, doses = [], []
    i = 0
    for name, n, age in (("FIVE", 5, 40.0), ("SIX", 6, 50.0), ("SIXNOAGE", 6, None)):
        for _ in range(n):
            i += 1
            rows.append(_report(i, died="Y", age_yrs=age))
            doses.append({"vaers_id": i, "vax_type": "T", "vax_manu": "M", "vax_name": name})
    out = reports.deaths_by_vaccine(raw(spark, "vax_reports", rows), raw(spark, "vax_doses", doses)).collect()
    assert [tuple(r) for r in out] == [("SIX", 6, 50, 50)]


def test_states_above_average_include_zero_death_states(spark):
    rows = [_report(1, state="A"), _report(2, state="B")]
    rows += [_report(10 + i, state="C", died="Y") for i in range(2)]
    rows += [_report(20 + i, state="D", died="Y") for i in range(2)]
    rows += [_report(30, state=None, died="Y")]
    out = reports.states_above_average_deaths(raw(spark, "vax_reports", rows)).collect()
    assert [tuple(r) for r in out] == [("C", 2), ("D", 2)]


def test_vaccination_name_lookup_fans_out_and_lot_copies_collapse(spark):
    rep = raw(spark, "vax_reports", [_report(1, vax_date="03/01/2018")])
    doses = raw(
        spark,
        "vax_doses",
        [
            {"vaers_id": 1, "vax_type": "FLU4", "vax_manu": "M", "vax_name": "FLU", "vax_lot": "L1"},
            {"vaers_id": 1, "vax_type": "FLU4", "vax_manu": "M", "vax_name": "FLU", "vax_lot": "L1-R"},
            {"vaers_id": 2, "vax_type": "FLUX", "vax_manu": "M", "vax_name": "FLU", "vax_lot": "L2"},
        ],
    )
    adm = vaccine.vaccination(rep, doses, vaccine.vaccine_dim(doses), vaccine.maker_dim(doses)).collect()
    assert sorted((r.vaccination_id, r.vax_id) for r in adm) == [(1, 1), (2, 2)]
    assert {r.vax_date for r in adm} == {dt.date(2018, 3, 1)}


def _drug_case(pid, **kw):
    base = {"primaryid": pid, "caseid": pid // 10, "caseversion": 1, "i_f_code": "I", "fda_dt": 20180801,
            "fda_dt_num": dt.date(2018, 8, 1), "init_fda_dt": 20180801, "init_fda_dt_num": dt.date(2018, 8, 1),
            "rept_cod": "EXP", "occr_country": "US", "event_dt_num": dt.date(2018, 3, 5), "sex": "F",
            "age": 40, "age_cod": "YR", "mfr_sndr": "S"}
    base.update(kw)
    return base


def test_monthly_comparison_counts_cases_and_outcome_rows(spark):
    demo = raw(spark, "drug_demo", [_drug_case(11), _drug_case(21), _drug_case(31, occr_country="CA")])
    outcomes = raw(spark, "drug_outcomes", [
        {"primaryid": 11, "caseid": 1, "outc_cod": "DE"},
        {"primaryid": 11, "caseid": 1, "outc_cod": "HO"},
        {"primaryid": 31, "caseid": 3, "outc_cod": "DE"},
    ])
    rep = raw(spark, "vax_reports", [_report(1, onset_date="03/09/2018", died="Y"), _report(2, onset_date="04/09/2018")])
    out = cross.compare_by_month(rep, demo, outcomes).collect()
    assert [tuple(r) for r in out] == [(3, 2, 1, 1, 1, 1, 0)]


def test_daily_comparison_drops_days_missing_on_either_side(spark):
    days = [dt.date(2017, 12, 31), dt.date(2018, 1, 1), dt.date(2018, 12, 31), dt.date(2019, 1, 1)]
    demo = raw(spark, "drug_demo", [_drug_case(10 * (i + 1) + 1, event_dt_num=d) for i, d in enumerate(days)])
    outcomes = raw(spark, "drug_outcomes", [])
    rep = raw(spark, "vax_reports", [_report(i + 1, onset_date=d.strftime("%m/%d/%Y")) for i, d in enumerate(days)])
    out = cross.compare_by_date(rep, demo, outcomes).collect()
    assert [r.date for r in out] == days[1:3]


def test_age_comparison_keeps_drug_ages_only(spark):
    demo = raw(spark, "drug_demo", [_drug_case(11, age=30), _drug_case(21, age=None), _drug_case(31, age=60)])
    rep = raw(spark, "vax_reports", [_report(1, onset_date="05/05/2018", age_yrs=30.2), _report(2, onset_date="05/05/2018", age_yrs=70.0)])
    out = cross.compare_by_age(rep, demo, raw(spark, "drug_outcomes", [])).collect()
    assert [tuple(r) for r in out] == [(30, 1, 1), (60, 1, None)]


def test_sex_comparison_counts_joined_rows_of_copies(spark):
    # A version written twice pairs each patient copy with each event copy.
    demo = raw(spark, "drug_demo", [_drug_case(11, sex="M"), _drug_case(11, sex="M"), _drug_case(21, sex="F")])
    outcomes = raw(spark, "drug_outcomes", [{"primaryid": 11, "caseid": 1, "outc_cod": "DE"}])
    rep = raw(spark, "vax_reports", [_report(1, onset_date="05/05/2018", sex="M", l_threat="Y")])
    out = {r.sex: r for r in cross.compare_by_sex(rep, demo, outcomes).collect()}
    assert set(out) == {"M"}
    assert (out["M"].drug_cases, out["M"].drug_death, out["M"].vaccine_life_threat) == (1, 4, 1)


def test_patient_years_drops_ages_without_known_unit(spark):
    demo = raw(spark, "drug_demo", [_drug_case(11, age=None, age_cod="MON"), _drug_case(21, age=40), _drug_case(31, age=40, age_cod=None)])
    patients = drug.patient(demo)
    years = drug.patient_years(patients).orderBy("case_id").collect()
    assert [(r.case_id, r.age_yrs) for r in years] == [(11, None), (21, 40)]
    rec = {r.age_unit: (r.before_rows, r.after_rows, r.lost) for r in drug.age_reconcile(drug.patient_rows(demo)).collect()}
    assert rec == {"MON": (1, 1, 0), "YR": (1, 1, 0), None: (1, 0, 1)}


def test_approximate_monthly_counts_stay_within_five_percent(spark, root):
    from aevault.sources.raw import read_raw

    args = [read_raw(spark, root, t) for t in ("vax_reports", "drug_demo", "drug_outcomes")]
    exact = {r.month: r for r in cross.compare_by_month(*args).collect()}
    approx = {r.month: r for r in cross.approx_compare_by_month(*args).collect()}
    assert set(exact) == set(approx)
    for m, e in exact.items():
        a = approx[m]
        assert (a.drug_death, a.drug_hospitalization, a.vaccine_death, a.vaccine_hospitalization) == (
            e.drug_death, e.drug_hospitalization, e.vaccine_death, e.vaccine_hospitalization)
        assert abs(a.drug_cases - e.drug_cases) <= round(0.05 * e.drug_cases)
        assert abs(a.vaccine_cases - e.vaccine_cases) <= round(0.05 * e.vaccine_cases)


def test_patient_years_equals_the_union_of_per_unit_conversions(spark, small_root):
    from functools import reduce

    from pyspark.sql import functions as F

    from aevault.sources.raw import read_raw
    from tests.helpers import rows_of

    patients = drug.patient_rows(read_raw(spark, small_root, "drug_demo"))
    cols = ["case_id", "sex", "age_yrs", "age_group", "weight", "weight_unit"]
    branches = [patients.filter(F.col("age_unit") == "YR").withColumn("age_yrs", F.col("age"))]
    for unit, divisor in (("MON", 12.0), ("WK", 52.14), ("DY", 365.0), ("HR", 8760.0)):
        branches.append(
            patients.filter(F.col("age_unit") == unit).withColumn("age_yrs", F.floor(F.col("age") / divisor).cast("bigint"))
        )
    branches.append(patients.filter(F.col("age_unit") == "DEC").withColumn("age_yrs", F.col("age") * 10))
    known = ("YR", "MON", "WK", "DY", "HR", "DEC")
    branches.append(
        patients.filter(F.col("age").isNull() & (F.col("age_unit").isNull() | ~F.col("age_unit").isin(*known)))
        .withColumn("age_yrs", F.lit(None).cast("bigint"))
    )
    union = reduce(lambda a, b: a.unionByName(b), [b.select(*cols) for b in branches])
    assert rows_of(drug.patient_years(patients).select(*cols)) == rows_of(union)


def test_reaction_signal_matches_a_hand_computed_table(spark):
    from aevault.plans.signals import drug_reaction_signal

    # Versions 1-4 take ingredient X; reaction R appears on 1, 2, 3 and on 5 (ingredient Y).
    lines = raw(spark, "drug_lines", [
        {"primaryid": p, "caseid": p, "drug_seq": 1, "role_cod": "PS", "prod_ai": ai}
        for p, ai in ((1, "X"), (2, "X"), (3, "X"), (4, "X"), (5, "Y"), (6, "Y"), (7, "Y"), (7, None))
    ])
    reactions = raw(spark, "drug_reactions", [
        {"primaryid": p, "caseid": p, "pt": pt}
        for p, pt in ((1, "R"), (1, "R"), (2, "R"), (3, "R"), (4, "S"), (5, "R"), (6, "S"), (7, "S"), (8, "R"))
    ])
    out = {(r.active_ingredient, r.reaction): r for r in drug_reaction_signal(lines, reactions).collect()}
    xr = out[("X", "R")]
    # a=3, b=1, c=1, d=2 over 7 versions with an ingredient and a reaction.
    assert (xr.reports, xr.ingredient_reports, xr.reaction_reports, xr.total_reports) == (3, 4, 4, 7)
    assert abs(xr.prr - (3 / 4) / (1 / 3)) < 1e-12
    assert abs(xr.chi_square - 7 * (3 * 2 - 1 * 1) ** 2 / (4 * 3 * 4 * 3)) < 1e-12
    assert xr.signal is False
    assert set(out) == {("X", "R"), ("X", "S"), ("Y", "R"), ("Y", "S")}


def test_pair_listings_equal_the_literal_pair_join_with_a_hot_report(spark):
    from pyspark.sql import functions as F

    from aevault.plans import listings
    from tests.helpers import bag

    # Report 1 is hot: 30 symptom rows (with copies) and 20 dose rows; the others are small.
    reports_rows = [_report(1, died="Y", datedied="05/01/2018", vax_date="04/01/2018", recovd="Y", state="TX")]
    reports_rows += [_report(i, died="Y", datedied=f"05/0{i}/2018", vax_date="04/02/2018", recovd="Y", state="TX") for i in (2, 3)]
    reports_rows += [_report(4, state="TX")]
    symptoms_rows = [{"vaers_id": 1, "symptom1": f"S{i % 7}", "symptom2": "Blindness" if i % 5 == 0 else None} for i in range(30)]
    symptoms_rows += [{"vaers_id": 2, "symptom1": "Blindness"}, {"vaers_id": 9, "symptom1": "Blindness"}]
    doses_rows = [{"vaers_id": 1, "vax_type": "HPVX" if i % 3 else "FLU4", "vax_manu": f"M{i % 4}", "vax_name": f"V{i % 6}"} for i in range(20)]
    doses_rows += [{"vaers_id": 3, "vax_type": "HPVX", "vax_manu": "M", "vax_name": "W"}]
    rep, sym, dos = raw(spark, "vax_reports", reports_rows), raw(spark, "vax_symptoms", symptoms_rows), raw(spark, "vax_doses", doses_rows)
    for k in (1, 12, 500):
        pe = vaccine.patient_event(rep, sym)
        ve = vaccine.vaccine_event(rep, dos)
        wide = pe.alias("p").join(ve.alias("v"), "vaers_id").filter(F.col("p.died"))
        brute = wide.select("p.datedied", "v.vax_date", "v.vax_name", "v.vax_type", "v.vax_manu").orderBy(
            F.col("datedied").desc_nulls_last(), *[F.col(c).asc_nulls_first() for c in ("vax_date", "vax_name", "vax_type", "vax_manu")]
        ).limit(k)
        assert bag(listings.fatal_case_vaccines(rep, sym, dos, k).collect()) == bag(brute.collect())
        cols = ["vax_name", "vax_type", "symptom1", "symptom2", "symptom3"]
        lit = rep.filter((F.col("recovd") == "Y") & (F.col("state") == "TX")).select("vaers_id").join(dos, "vaers_id").join(sym, "vaers_id")
        brute = lit.select(*cols).orderBy(*[F.col(c).asc_nulls_first() for c in cols]).limit(k)
        assert bag(listings.recovered_in_state(rep, sym, dos, "TX", k).collect()) == bag(brute.collect())
        full = dos.join(sym, "vaers_id", "full").filter(F.array_contains(F.array("symptom1", "symptom2", "symptom3"), "Blindness"))
        brute = full.select("vax_name", "vax_type", "vax_manu").orderBy(*[F.col(c).asc_nulls_first() for c in ("vax_name", "vax_type", "vax_manu")]).limit(k)
        assert bag(listings.vaccines_for_symptom(sym, dos, "Blindness", 3, k).collect()) == bag(brute.collect())
        full = sym.alias("s").join(dos.alias("d"), F.col("s.vaers_id") == F.col("d.vaers_id"), "full").filter(F.col("d.vax_type") == "HPVX")
        brute = full.orderBy(F.col("d.vaers_id").desc(), *[F.col(f"s.{c}").asc_nulls_first() for c in ("symptom1", "symptom2", "symptom3")]).select("s.symptom1", "s.symptom2", "s.symptom3").limit(k)
        assert bag(listings.symptoms_for_vaccine(sym, dos, "HPVX", k).collect()) == bag(brute.collect())


def test_latest_version_per_case(spark):
    demo = raw(spark, "drug_demo", [
        _drug_case(11, caseid=1, caseversion=1),
        _drug_case(12, caseid=1, caseversion=2, age=-4),
        _drug_case(12, caseid=1, caseversion=2, age=-4),
        _drug_case(21, caseid=2, caseversion=1),
        _drug_case(31, caseid=3, caseversion=None, fda_dt_num=dt.date(2018, 9, 1)),
        _drug_case(32, caseid=3, caseversion=None, fda_dt_num=dt.date(2018, 8, 1)),
    ])
    out = {r.caseid: r for r in drug.latest_versions(demo).collect()}
    assert {k: r.primaryid for k, r in out.items()} == {1: 12, 2: 21, 3: 31}
    assert out[1].age == 10
