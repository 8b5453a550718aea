"""Feature engineering: build the training table from raw stays."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, when

from riskframe.functions.flags import presence_flag, usage_flag
from riskframe.functions.text import range_midpoint
from riskframe.jobs.validation import expired_outcomes, require_no_return_after_death
from riskframe.operators.codes import with_code_group
from riskframe.operators.gates import require_no_violations
from riskframe.operators.history import with_prior_count
from riskframe.operators.rules import broken_rules, failing_values
from riskframe.readmission import (
    DISPOSITION,
    FEATURES,
    GIVEN,
    LABEL,
    MEDICINE_COUNT,
    MEDICINE_RULES,
    MEDICINES,
    NOT_GIVEN,
    PATIENT_KEY,
    PRIOR_STAYS,
    RECORDED_FEATURES,
    STAY_KEY,
    STAY_RULES,
    CANDIDATE_FEATURES,
    UNKNOWN,
    readmission_label,
    expired,
    is_valid_stay,
    medicine_count,
)
from riskframe.runtime import repartition_if_small
from riskframe.sources.store import TableStore

FEATURE_TABLE_COLUMNS = (STAY_KEY, PATIENT_KEY, *FEATURES, LABEL)
USAGE_FLAG_COLUMNS = tuple(f"on_{medicine}" for medicine in MEDICINES)

# The only open-ended weight range, mapped to the value used in place of a midpoint.
_OPEN_WEIGHT_BANDS = {">200": 200}


def with_weight_features(stays: DataFrame) -> DataFrame:
    """Add ``has_weight``, ``weight_parsed`` (range midpoint) and ``unreadable`` (parse failure).

    Few stays have a weight, so missing values are not imputed.
    """
    parsed = stays.withColumns(
        {
            "has_weight": presence_flag("weight", UNKNOWN),
            "weight_parsed": range_midpoint("weight", _OPEN_WEIGHT_BANDS),
        }
    )
    is_recorded = col("weight").isNotNull() & (col("weight") != UNKNOWN)
    return parsed.withColumn("unreadable", is_recorded & col("weight_parsed").isNull())


def with_medication_flags(stays: DataFrame, strict: bool = False) -> DataFrame:
    """Add an ``on_<medicine>`` flag per medicine, their sum, and the count of ``invalid_values``.

    An invalid value makes its flag and the sum null, or raises if ``strict`` is set.
    """
    if strict:
        invalid_values = failing_values(stays, MEDICINE_RULES, STAY_KEY)
        require_no_violations(
            invalid_values, "Invalid medicine values", ["column_name", "bad_value"]
        )
    flags = {
        flag: usage_flag(name, NOT_GIVEN, GIVEN)
        for flag, name in zip(USAGE_FLAG_COLUMNS, MEDICINES)
    }
    invalid_values = expr(
        " + ".join(f"bigint({flag} IS NULL)" for flag in USAGE_FLAG_COLUMNS)
    )
    flagged = stays.withColumns({**flags, MEDICINE_COUNT: medicine_count()})
    return flagged.withColumn("invalid_values", invalid_values)


def split_cohorts(stays: DataFrame, store: TableStore) -> tuple[DataFrame, DataFrame]:
    """Publish and return the labelled stays as two tables, ``alive`` and ``expired``."""
    labelled = repartition_if_small(stays).withColumn(LABEL, readmission_label())
    cohort = when(expired(), "expired").otherwise("alive")
    store.route(
        labelled, cohort, {"alive": labelled.columns, "expired": labelled.columns}
    )
    return store.read("alive"), store.read("expired")


def build_feature_table(stays: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the features and label for every distinct, valid stay, excluding deaths.

    ``keep`` lists additional input columns to pass through.
    """
    valid_stays = featurize_and_validate_stays(stays, keep).filter(
        col("is_sound") & ~expired()
    )
    return valid_stays.select(*FEATURE_TABLE_COLUMNS, *keep)


def build_experimental_feature_table(
    stays: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Extend :func:`build_feature_table` with the candidate weight and diagnosis-group features."""
    with_weight = with_weight_features(build_feature_table(stays, keep=["weight"]))
    enriched = with_code_group(with_weight, "diag_1", dictionary)
    return enriched.select(*FEATURE_TABLE_COLUMNS, *CANDIDATE_FEATURES)


def publish_features(
    stays: DataFrame, store: TableStore, strict: bool = False
) -> DataFrame:
    """Publish and return ``features``, recording every excluded stay in audit tables.

    ``quarantined_stays`` holds stays that violate a rule, ``expired_stays`` the remaining deaths,
    and ``expired_outcomes`` counts deaths marked as readmitted. With ``strict``, a rule violation
    or a death marked as readmitted raises and nothing is published.
    """
    outcome_columns = [STAY_KEY, PATIENT_KEY, DISPOSITION, "readmitted"]
    columns_by_table = {
        "features": FEATURE_TABLE_COLUMNS,
        "quarantined_stays": [*outcome_columns, "broken_rules"],
        "expired_stays": outcome_columns,
    }
    target_table = (
        when(~col("is_sound"), "quarantined_stays")
        .when(expired(), "expired_stays")
        .otherwise("features")
    )
    with store.transaction():
        store.route(
            featurize_and_validate_stays(stays, ["readmitted"]),
            target_table,
            columns_by_table,
        )
        quarantined = store.read("quarantined_stays")
        excluded_stays = store.read("expired_stays").unionByName(
            quarantined.select(outcome_columns)
        )
        death_outcomes = store.replace(
            "expired_outcomes", expired_outcomes(excluded_stays)
        )
        if strict:
            violations = quarantined.select(explode("broken_rules").alias("rule"))
            require_no_violations(
                violations, "Stays break the declared rules", ["rule"]
            )
            require_no_return_after_death(death_outcomes)
    return store.read("features")


def featurize_and_validate_rows(
    stays: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute row-level features, the label, ``is_sound`` and, for invalid rows, ``broken_rules``.

    The medicine columns are reduced to a count, which halves the row width in a later shuffle.
    """
    is_valid = is_valid_stay(col(MEDICINE_COUNT))
    return stays.withColumn(MEDICINE_COUNT, medicine_count()).select(
        STAY_KEY,
        PATIENT_KEY,
        *RECORDED_FEATURES,
        MEDICINE_COUNT,
        *keep,
        readmission_label().alias(LABEL),
        is_valid.alias("is_sound"),
        when(~is_valid, broken_rules(STAY_RULES)).alias("broken_rules"),
    )


def featurize_and_validate_stays(
    stays: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Featurize and validate each distinct stay, and count prior stays before any filtering."""
    return with_prior_count(
        featurize_and_validate_rows(stays, keep), PATIENT_KEY, STAY_KEY, PRIOR_STAYS
    )
