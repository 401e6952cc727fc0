"""Declared schemas of the raw report tables and of the warehouse tables.

Column names are lower case and in file order. Types are Spark SQL DDL strings so the
same text can be given to ``spark.read.schema`` and to ``DataFrame.to``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TYPES: dict[str, DataType] = {
    "bigint": LongType(),
    "double": DoubleType(),
    "string": StringType(),
    "date": DateType(),
    "boolean": BooleanType(),
}

# Raw vaccine report file, as delivered: dates and flags are still text.
VAX_REPORTS_RAW = (
    "vaers_id bigint, recvdate string, state string, age_yrs double, cage_yr bigint, cage_mo double, "
    "sex string, died string, datedied string, l_threat string, er_visit string, hospital string, "
    "hospdays bigint, x_stay string, disable string, recovd string, vax_date string, onset_date string, "
    "numdays bigint, lab_data string, v_adminby string, cur_ill string, history string, prior_vax string, "
    "splttype string, form_vers bigint, todays_date string, birth_defect string, ofc_visit string, "
    "er_ed_visit string, allergies string, v_fundby string, other_meds string"
)

# Typed vaccine report staging table.
VAX_REPORTS_TYPED = (
    "vaers_id bigint, recvdate date, state string, age_yrs double, cage_yr bigint, cage_mo double, "
    "sex string, died boolean, datedied date, l_threat boolean, er_visit boolean, hospital boolean, "
    "hospdays bigint, x_stay boolean, disable boolean, recovd string, vax_date date, onset_date date, "
    "numdays bigint, lab_data string, v_adminby string, cur_ill string, history string, prior_vax string, "
    "splttype string, form_vers bigint, todays_date date, birth_defect string, ofc_visit boolean, "
    "er_ed_visit boolean, allergies string, v_fundby string, other_meds string"
)

VAX_SYMPTOMS = (
    "vaers_id bigint, symptom1 string, symptomversion1 double, symptom2 string, symptomversion2 double, "
    "symptom3 string, symptomversion3 double, symptom4 string, symptomversion4 double, "
    "symptom5 string, symptomversion5 double"
)

VAX_DOSES = (
    "vaers_id bigint, vax_type string, vax_manu string, vax_lot string, vax_dose_series string, "
    "vax_route string, vax_site string, vax_name string"
)

DRUG_DEMO = (
    "primaryid bigint, caseid bigint, caseversion bigint, i_f_code string, i_f_code_num bigint, "
    "event_dt bigint, event_dt_num date, mfr_dt bigint, mfr_dt_num date, init_fda_dt bigint, "
    "init_fda_dt_num date, fda_dt bigint, fda_dt_num date, rept_cod string, rept_cod_num bigint, "
    "auth_num string, mfr_num string, mfr_sndr string, lit_ref string, age bigint, age_cod string, "
    "age_grp string, age_grp_num string, sex string, e_sub string, wt double, wt_cod string, "
    "rept_dt bigint, rept_dt_num date, to_mfr string, occp_cod string, reporter_country string, "
    "occr_country string, occp_cod_num bigint"
)

DRUG_LINES = (
    "primaryid bigint, caseid bigint, drug_seq bigint, role_cod string, drugname string, prod_ai string, "
    "val_vbm bigint, route string, dose_vbm string, cum_dose_chr double, cum_dose_unit string, "
    "dechal string, rechal string, lot_num string, exp_dt string, exp_dtstr string, exp_dt_mult bigint, "
    "nda_num string, dose_amt double, dose_unit string, dose_form string, dose_freq string"
)

DRUG_REACTIONS = "primaryid bigint, caseid bigint, pt string, drug_rec_act string"

DRUG_OUTCOMES = "primaryid bigint, caseid bigint, outc_cod string"

DRUG_INDICATIONS = "primaryid bigint, caseid bigint, indi_drug_seq bigint, indi_pt string"

# Raw table name -> declared schema.
RAW_TABLES: dict[str, str] = {
    "vax_reports": VAX_REPORTS_RAW,
    "vax_symptoms": VAX_SYMPTOMS,
    "vax_doses": VAX_DOSES,
    "drug_demo": DRUG_DEMO,
    "drug_lines": DRUG_LINES,
    "drug_reactions": DRUG_REACTIONS,
    "drug_outcomes": DRUG_OUTCOMES,
    "drug_indications": DRUG_INDICATIONS,
}

VACCINE_TABLES = ("vax_reports", "vax_symptoms", "vax_doses")
DRUG_TABLES = ("drug_demo", "drug_lines", "drug_reactions", "drug_outcomes", "drug_indications")

# Cleansed adverse events: the declared output schema of the event cleansing.
CLEAN_EVENTS = (
    "vaers_id bigint, onset_date date, recovd boolean, died boolean, datedied date, l_threat boolean, "
    "ofc_visit boolean, er_visit boolean, er_ed_visit boolean, hospital boolean, hospdays bigint, "
    "x_stay boolean, disable boolean, birth_defect boolean, other_meds string, cur_ill string, "
    "history string, prior_vax string"
)

# Cleansed vaccinations: the declared output schema of the vaccination cleansing.
CLEAN_VACCINATIONS = (
    "vaccination_id bigint, vaers_id bigint, vax_date date, vax_id bigint, manu_id bigint, "
    "v_adminby string, v_fundby string, vax_route string, vax_site string"
)


def columns(ddl: str) -> list[tuple[str, str]]:
    """``(name, type)`` pairs of a flat DDL column list, in order."""
    pairs = []
    for item in ddl.split(","):
        name, type_name = item.split()
        pairs.append((name, type_name))
    return pairs


def struct(ddl: str) -> StructType:
    """A nullable ``StructType`` for a flat DDL column list (no session needed)."""
    return StructType([StructField(n, _TYPES[t], True) for n, t in columns(ddl)])


def column_names(ddl: str) -> list[str]:
    """Column names of a DDL column list, in order."""
    return [n for n, _ in columns(ddl)]
