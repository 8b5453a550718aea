"""End-to-end pipeline from raw stays to a published, calibrated model."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from riskframe.jobs import modelling, validation
from riskframe.jobs.features import publish_features
from riskframe.jobs.registry import Registry
from riskframe.jobs.vocabularies import export_vocabularies_from_counts
from riskframe.ml.boosting import BoostingSettings
from riskframe.operators.splits import with_train_test_split
from riskframe.readmission import DIAGNOSES, LABEL, MONITORED_COLUMNS, STAY_KEY
from riskframe.runtime import run_concurrently, create_small_df
from riskframe.sources.store import TableStore

log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = """
    stage string, input_rows bigint, feature_rows bigint, feature_positives bigint,
    test_rows bigint, tn bigint, fp bigint, fn bigint, tp bigint,
    precision double, recall double, brier double, calibration_error double
"""


def run_end_to_end(
    stays: DataFrame,
    baseline: DataFrame,
    store: TableStore,
    settings: BoostingSettings = BoostingSettings(),
    strict: bool = False,
    keep_champion: bool = False,
    metric: str = "precision",
    keyed_stays: DataFrame | None = None,
) -> DataFrame:
    """Validate, build features, train, select the champion and calibrate it.

    Returns ``run_summary``, the test metrics before and after calibration. If the population has
    drifted, only the validation report is published and the summary is empty. All other output is
    committed atomically at the end, so a failed run leaves the previous output in place.

    With ``strict``, raises on a rule violation, drift or a death marked as readmitted. The run
    starts without a champion, unless ``keep_champion`` retains the stored one for comparison.
    Features are built from ``keyed_stays`` if given; pass it if ``stays`` has unreliable ids.
    """
    counts = validation.count_values(stays, [*MONITORED_COLUMNS, *DIAGNOSES])
    report = validation.validate(stays, baseline, store, counts)
    if strict:
        validation.require_each_in_turn(report)
    checks = report.collect()
    if drifted_columns := sorted(
        row.column_name for row in checks if row.rule == "drift" and row.failed
    ):
        log.warning(
            "Not training, because the population has drifted in %s", drifted_columns
        )
        return create_small_df(store.spark, [], _SUMMARY_SCHEMA)

    registry = Registry(store)
    with store.transaction():
        if not keep_champion:
            registry.start_afresh(modelling.DEFAULT_FAMILY)
        steps = [
            lambda: publish_features(
                stays if keyed_stays is None else keyed_stays, store, strict
            ),
            lambda: export_vocabularies_from_counts(counts, store),
        ]
        features, _ = run_concurrently(store.spark, steps)
        split_df = with_train_test_split(features, STAY_KEY)
        challenger_result = modelling.train_challenger(
            split_df, registry, settings, metric=metric
        )
        if not modelling.publish_champion(split_df, challenger_result, registry):
            raise LookupError(
                f"The model of champion {challenger_result.champion_hash} is missing"
            )
        return store.replace(
            "run_summary", _build_run_summary(checks[0].checked_rows, features, store)
        )


def _build_run_summary(
    input_rows: int, features: DataFrame, store: TableStore
) -> DataFrame:
    row_count, positive_count = features.agg(count("*"), F.sum(LABEL)).first()
    counts = {
        "input_rows": input_rows,
        "feature_rows": row_count,
        "feature_positives": positive_count,
    }
    stages = (
        store.read("calibration_report")
        .withColumnRenamed("scored", "test_rows")
        .collect()
    )
    return create_small_df(
        store.spark, [counts | stage.asDict() for stage in stages], _SUMMARY_SCHEMA
    )
