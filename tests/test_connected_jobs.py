"""Integration tests for CSV ingestion and the downstream jobs that read its output."""

import pyarrow.compute as pc
import pyarrow.csv
import pytest
from riskframe.operators.gates import DataQualityError
from riskframe.plans import drift, features, ingest, quality
from riskframe.plans.features_sql import FEATURE_TABLE
from riskframe.plans.ingest_sql import CURRENT_STAYS
from tests.helpers import load, rows, make_stay, table

HISTORY = [make_stay(1), make_stay(2, gender="Female")]


def write_csv_folder(spark, folder, stays):
    folder.mkdir()
    pyarrow.csv.write_csv(
        table(spark, "encounters", stays).toArrow(), folder / "stays.csv"
    )
    return str(folder)


def test_saved_baseline_accepts_source_csv_and_rejects_drifted_csv(
    spark, store, tmp_path
):
    baseline_csv = write_csv_folder(spark, tmp_path / "same", HISTORY)
    drifted_csv = write_csv_folder(
        spark, tmp_path / "shifted", [make_stay(3), make_stay(4)]
    )
    ingest.ingest_encounter_files(spark, "unused", store.root, stays_csv=baseline_csv)
    drift.drift_baseline_job(spark, "unused", store.root, stays_dir=store.root)
    strict_options = {"strict": True, "baseline_dir": store.root}
    quality.validation_job(spark, "unused", stays_csv=baseline_csv, **strict_options)
    drift.drift_gate(spark, "unused", stays_dir=store.root, **strict_options)
    with pytest.raises(DataQualityError, match="gender drift$"):
        quality.validation_job(spark, "unused", stays_csv=drifted_csv, **strict_options)


EXPIRED_FIELDS = {"discharge_disposition_id": 11, "readmitted": ">30"}


@pytest.mark.parametrize(
    "delivery, complaint",
    [
        (
            [make_stay(3, **EXPIRED_FIELDS), make_stay(3, age="[0-10)")],
            "schema: delivery encounter_id unique$",
        ),
        (
            [make_stay(3, **EXPIRED_FIELDS), make_stay(4, age="[0-10)")],
            "drifted: delivery age drift$",
        ),
        (
            [make_stay(3, **EXPIRED_FIELDS), make_stay(4)],
            "as readmitted: delivery readmitted expired_outcome$",
        ),
    ],
)
def test_intake_checks_schema_then_drift_then_expired_outcomes(
    spark, store, tmp_path, delivery, complaint
):
    history_csv = write_csv_folder(
        spark,
        tmp_path / "old",
        [make_stay(1, discharge_disposition_id=11), make_stay(2)],
    )
    write_csv_folder(spark, tmp_path / "delivery", delivery)
    with pytest.raises(DataQualityError, match=complaint):
        ingest.file_intake_job(
            spark, str(tmp_path), store.root, history_csv=history_csv, strict=True
        )
    report = store.read("intake_report")
    assert rows(report, "checked_rows") == [(2,)] * 50
    assert (
        rows(report.filter("source = 'history'"), "measure", "failed")
        == [(0, False)] * 25
    )


def test_ingested_stays_produce_one_feature_row_per_encounter_id(
    spark, store, tmp_path
):
    stays = [
        make_stay(1),
        make_stay(1),
        make_stay(None),
        make_stay(2, race="A"),
        make_stay(2, race="B"),
        make_stay(3),
    ]
    path = write_csv_folder(spark, tmp_path / "delivery", stays)
    ingest.ingest_encounter_files(spark, "unused", store.root, stays_csv=path)
    features_df = features.feature_job(spark, "unused", stays_dir=store.root)
    assert rows(features_df, "encounter_id", "prior_readmissions") == [
        (1, 0),
        (2, 1),
        (3, 2),
    ]
