"""Columns, code lists, validation rules and features for the hospital readmission preset."""

from pyspark.sql import Column

from riskframe.functions.flags import binary_label, is_one_of, usage_count
from riskframe.operators import rules

STAY_KEY = "encounter_id"
PATIENT_KEY = "patient_nbr"
LABEL = "readmitted_dummy"
DISPOSITION = "discharge_disposition_id"
MEDICINE_COUNT = "number_of_diabetes_medications"
PRIOR_STAYS = "prior_readmissions"

# The source's sentinel for "not recorded". Treated as a separate category, not as null.
UNKNOWN = "?"

# Discharge dispositions that mean the patient died.
EXPIRED_DISPOSITIONS = (11, 19, 20, 21)

# Sort key for versions of a stay; the highest version is the current one.
VERSION_COLUMNS = ("recorded_at", "feed_id")

DEMOGRAPHICS = ("race", "gender", "age")
ADMISSION_CODES = ("admission_type_id", DISPOSITION, "admission_source_id")
CARE_COUNTS = (
    "time_in_hospital",
    "num_lab_procedures",
    "num_procedures",
    "num_medications",
    "number_outpatient",
    "number_emergency",
    "number_inpatient",
)
DIAGNOSES = ("diag_1", "diag_2", "diag_3")

# One column per diabetes medicine, followed by the values that indicate whether it was given.
MEDICINES = (
    "metformin",
    "repaglinide",
    "nateglinide",
    "chlorpropamide",
    "glimepiride",
    "acetohexamide",
    "glipizide",
    "glyburide",
    "tolbutamide",
    "pioglitazone",
    "rosiglitazone",
    "acarbose",
    "miglitol",
    "troglitazone",
    "tolazamide",
    "examide",
    "citoglipton",
    "insulin",
    "glyburide_metformin",
    "glipizide_metformin",
    "glimepiride_pioglitazone",
    "metformin_rosiglitazone",
    "metformin_pioglitazone",
)
NOT_GIVEN = "No"
GIVEN = ("Down", "Up", "Steady")

STAY_COLUMNS = (
    STAY_KEY,
    PATIENT_KEY,
    *DEMOGRAPHICS,
    "weight",
    *ADMISSION_CODES,
    *CARE_COUNTS,
    *DIAGNOSES,
    "number_diagnoses",
    *MEDICINES,
    "readmitted",
)

# Columns monitored for drift against the saved baseline.
MONITORED_COLUMNS = ("gender", "race", "age", *ADMISSION_CODES)

# Model inputs in feature vector order: raw stay columns, then the two derived features.
RECORDED_FEATURES = (
    *DEMOGRAPHICS,
    *ADMISSION_CODES,
    *CARE_COUNTS,
    *DIAGNOSES,
    "number_diagnoses",
)
FEATURES = (*RECORDED_FEATURES, MEDICINE_COUNT, PRIOR_STAYS)
CATEGORICAL_FEATURES = (*DEMOGRAPHICS, *DIAGNOSES)
MINI_FEATURES = (
    *DIAGNOSES,
    "number_inpatient",
    "admission_source_id",
    "age",
    "num_medications",
)
CANDIDATE_FEATURES = ("has_weight", "weight_parsed", "representative_term_first")

_TEXT_COLUMNS = {*CATEGORICAL_FEATURES, "weight", *MEDICINES, "readmitted"}


def _get_column_types(*columns: str) -> dict[str, str]:
    return {
        column: "string" if column in _TEXT_COLUMNS else "bigint" for column in columns
    }


STAY_TYPES = _get_column_types(*STAY_COLUMNS)
REQUEST_TYPES = _get_column_types(*FEATURES)
REQUEST_DEFAULTS = {"diag_2": UNKNOWN, "diag_3": UNKNOWN}

# The declared schema: columns required to be non-null in every input, and their allowed values.
DECLARED_TYPES = _get_column_types(
    STAY_KEY,
    PATIENT_KEY,
    *DEMOGRAPHICS,
    "weight",
    *ADMISSION_CODES,
    "time_in_hospital",
    "readmitted"
)
SCHEMA_RULES = (
    *(rules.not_null(column) for column in DECLARED_TYPES),
    rules.one_of("gender", ("Female", "Male", "Unknown/Invalid")),
    rules.between("admission_type_id", 1, 8),
    rules.between(DISPOSITION, 1, 29),
    rules.between("admission_source_id", 1, 26),
    rules.greater_than("time_in_hospital", 0),
    rules.one_of("readmitted", ("<30", ">30", "NO")),
)
MEDICINE_RULES = tuple(
    rules.one_of(medicine, (NOT_GIVEN, *GIVEN), null_passes=False)
    for medicine in MEDICINES
)
STAY_RULES = (*SCHEMA_RULES, *MEDICINE_RULES)


def readmission_label() -> Column:
    """Return the binary label: 0 when ``readmitted`` is exactly ``NO``, otherwise 1."""
    return binary_label("readmitted", negative="NO")


def expired() -> Column:
    """Return whether the stay ended in death. A missing disposition counts as survival."""
    return is_one_of(DISPOSITION, EXPIRED_DISPOSITIONS)


def medicine_count() -> Column:
    """Return the number of medicines given, or null if any medicine value is invalid."""
    return usage_count(MEDICINES, NOT_GIVEN, GIVEN)


def is_valid_stay(num_medicines: Column) -> Column:
    """Return whether a stay satisfies all ``STAY_RULES``, given its :func:`medicine_count`."""
    return num_medicines.isNotNull() & ~rules.violates_any_rule(SCHEMA_RULES)
