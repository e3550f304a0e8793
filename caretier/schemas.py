"""Schemas for the input and output tables."""

from collections.abc import Mapping

from caretier.vocabulary import CHRONIC_FLAGS


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to data types into a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


# The OMOP Common Data Model (CDM) claims tables used by the jobs.
CLAIMS_COLUMNS = {
    "person": {
        "person_id": "bigint",
        "gender_concept_id": "bigint",
        "year_of_birth": "int",
        "month_of_birth": "int",
        "birth_datetime": "string",
        "location_id": "bigint",
        "provider_id": "bigint",
        "care_site_id": "bigint",
        "person_source_value": "string",
        "gender_source_value": "string",
        "race_source_value": "int",
        "ethnicity_source_value": "int",
    },
    "member_location": {
        "location_id": "bigint",
        "address_1": "string",
        "city": "string",
        "state": "string",
        "county": "string",
    },
    "observation_period": {
        "observation_period_id": "bigint",
        "person_id": "bigint",
        "observation_period_start_date": "date",
        "observation_period_end_date": "date",
    },
    "visit_occurrence": {
        "visit_occurrence_id": "bigint",
        "person_id": "bigint",
        "visit_concept_id": "bigint",
        "visit_start_date": "date",
        "visit_start_datetime": "string",
        "visit_end_date": "date",
        "visit_end_datetime": "string",
        "provider_id": "bigint",
        "care_site_id": "bigint",
        "admitting_source_value": "string",
        "discharge_to_source_value": "string",
    },
    "condition_occurrence": {
        "condition_occurrence_id": "bigint",
        "person_id": "bigint",
        "condition_start_date": "date",
        "condition_end_date": "date",
        "stop_reason": "string",
        "visit_occurrence_id": "bigint",
        "condition_source_value": "string",
        "condition_status_source_value": "string",
    },
    "drug_exposure": {
        "drug_exposure_id": "bigint",
        "person_id": "bigint",
        "drug_concept_id": "bigint",
        "drug_exposure_start_date": "date",
        "drug_exposure_end_date": "date",
        "stop_reason": "string",
        "refills": "int",
        "days_supply": "int",
        "sig": "string",
        "lot_number": "string",
        "drug_source_value": "string",
        "route_source_value": "string",
        "dose_unit_source_value": "string",
    },
    "drug_era": {
        "drug_era_id": "bigint",
        "person_id": "bigint",
        "drug_concept_id": "bigint",
        "drug_era_start_date": "date",
        "drug_era_end_date": "date",
    },
    "procedure_occurrence": {
        "procedure_occurrence_id": "bigint",
        "person_id": "bigint",
        "procedure_date": "date",
        "procedure_datetime": "string",
        "quantity": "int",
        "visit_occurrence_id": "bigint",
        "procedure_source_value": "string",
        "qualifier_source_value": "string",
    },
    "death": {
        "person_id": "bigint",
        "death_date": "date",
        "death_datetime": "string",
        "cause_source_value": "string",
    },
}
CLAIMS_TABLES = tuple(CLAIMS_COLUMNS)

# Optional CDM tables. No feature depends on them, but they are validated and profiled if present.
OPTIONAL_EVENT_TABLES = ("measurement", "observation")
OPTIONAL_TABLES = (
    *OPTIONAL_EVENT_TABLES,
    "care_site",
    "condition_era",
    "cost",
    "device_exposure",
    "drug_strength",
    "payer_plan_period",
    "provider",
)

_CLINICAL_COLUMNS = {
    **dict.fromkeys(CHRONIC_FLAGS, "bigint"),
    "drug_exposures": "bigint",
    "distinct_drugs": "bigint",
    "drug_eras": "bigint",
    "distinct_conditions": "bigint",
    "distinct_procedures": "bigint",
}

MEMBER_FEATURE_COLUMNS = {
    "person_id": "bigint",
    "age": "int",
    "age_band": "string",
    "gender": "string",
    "race": "int",
    "ethnicity": "int",
    "state": "string",
    "inpatient_visits": "bigint",
    "outpatient_visits": "bigint",
    "er_visits": "bigint",
    "total_visits": "bigint",
    "distinct_care_sites": "bigint",
    "observation_months": "bigint",
    **_CLINICAL_COLUMNS,
}

TRAINING_COLUMNS = {
    "person_id": "bigint",
    "age": "int",
    "age_band": "string",
    "gender": "string",
    "race": "int",
    "state": "string",
    "observation_months": "bigint",
    "inpatient_visits": "bigint",
    "outpatient_visits": "bigint",
    "total_visits": "bigint",
    "distinct_care_sites": "bigint",
    **_CLINICAL_COLUMNS,
    "risk_class": "string",
    "split": "string",
    "label_rule_version": "string",
}

LABEL_COLUMNS = ("risk_class", "split", "label_rule_version")
MEMBER_FEATURES = tuple(name for name in MEMBER_FEATURE_COLUMNS if name != "person_id")
TRAINING_FEATURES = tuple(
    name for name in TRAINING_COLUMNS if name not in ("person_id", *LABEL_COLUMNS)
)

# Model inputs in feature vector order. Race is kept for audits only and is never an input.
CATEGORICAL_INPUTS = ("age_band", "gender", "state")
NUMERIC_INPUTS = tuple(
    name for name in TRAINING_FEATURES if name not in ("race", *CATEGORICAL_INPUTS)
)

CAPTURE_COLUMNS = {
    "event_id": "bigint",
    "endpoint_name": "string",
    "inference_time": "timestamp",
    "logged_at": "timestamp",
    "status_code": "int",
    "latency_ms": "bigint",
    "request_body": "string",
    "response_body": "string",
}

GROUND_TRUTH_COLUMNS = {
    "event_id": "bigint",
    "ground_truth_data": "struct<data: string>",
    "labeled_at": "timestamp",
}

SCORING_JOB_COLUMNS = {
    "job_id": "bigint",
    "model_name": "string",
    "job_status": "string",
    "created_at": "timestamp",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "logged_at": "timestamp",
    "input_rows": "bigint",
    "failure_reason": "string",
}
