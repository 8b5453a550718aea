"""Tests for parsing and loading input files. All malformed lines are synthetic."""

import csv
import io
import random

import pytest

from riskframe.jobs import ingest
from riskframe.plans.ingest import ingest_code_dictionary
from riskframe.sources import delimited
from tests.helpers import (
    make_df,
    make_message,
    rows,
    session_settings,
    make_stay,
    table,
)

TYPES = {"id": "bigint", "drug_name": "string", "note": "string"}


def make_text_files_df(spark, *contents):
    return make_df(
        spark, "file_id bigint, content string", enumerate(contents, start=1)
    )


def test_columns_are_mapped_by_per_file_header(spark):
    files_df = make_text_files_df(
        spark,
        '\r\n\nid,drug-name,note\r\n1,007, x \r\n\r\n-2,"a,""b""",""',
        'extra,"note",id\nignored,?,3\n',
        "id,note\n",
        "",
    )
    assert rows(delimited.parse_csv(files_df, TYPES)) == [
        (1, -2, 'a,"b"', None, None, None),
        (1, 1, "007", " x ", None, None),
        (2, 3, None, "?", None, None),
    ]


def test_malformed_lines_have_rejection_reason(spark):
    non_integer_lines = [
        f"{value},a" for value in ["x", " 1", "+1", "1.0", "-", "9" * 19, "١"]
    ]
    reasons = dict.fromkeys(non_integer_lines, "not_an_integer:id")
    reasons |= dict.fromkeys(["1", "1,a,", " "], "field_count")
    content = "\n".join(["id,note", *reasons, ",", f"-{'9' * 18},a"])
    parsed_df = delimited.parse_csv(make_text_files_df(spark, content), TYPES)
    assert (
        dict(rows(parsed_df.filter("reason IS NOT NULL"), "line", "reason")) == reasons
    )
    assert rows(parsed_df.filter("reason IS NULL"), "id") == [(1 - 10**18,), (None,)]


def test_parse_and_read_csv_round_trip_csv_writer_output(spark, tmp_path):
    rng = random.Random(3)

    def random_field():
        return "".join(rng.choices('", \\aé\t😀', k=rng.randrange(5)))

    records = [(i, random_field(), random_field()) for i in range(12_000)] + [
        (12_000, '"x,' * 300_000, "")
    ]
    buffer = io.StringIO()
    csv.writer(buffer).writerows([list(TYPES), *records])
    expected = [(i, name or None, note or None, None) for i, name, note in records]
    parsed_df = delimited.parse_csv(make_text_files_df(spark, buffer.getvalue()), TYPES)
    assert rows(parsed_df, *TYPES, "reason") == expected

    (tmp_path / "a.csv").write_bytes(buffer.getvalue().encode())
    (tmp_path / "b.csv").write_text("\nnote,id\nlast,99999\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "50000"}):
        stored_rows = rows(
            delimited.read_csv(spark, str(tmp_path), TYPES), *TYPES, "reason"
        )
    assert stored_rows == [*expected, (99999, None, "last", None)]


def test_parse_and_read_csv_keep_data_lines_matching_header(spark, tmp_path):
    contents = ["\r\nid,note\r\n" + "1,a\rb\nid,note\n" * 200, "note\nnote\n", "id\n"]
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.csv").write_bytes(content.encode())
    files_df = make_text_files_df(spark, *contents)
    columns = ["id", "note", "reason", "line"]
    expected = [(1, "a\rb", None, None)] * 200
    expected += [(None, "note", "not_an_integer:id", "id,note")] * 200
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        stored_df = delimited.read_csv(spark, str(tmp_path), TYPES)
        for parsed_df in (delimited.parse_csv(files_df, TYPES), stored_df):
            assert rows(parsed_df, *columns) == [*expected, (None, "note", None, None)]
        reports = [
            delimited.check_csv_columns(files_df, TYPES),
            delimited.check_stored_csv_columns(spark, str(tmp_path), TYPES),
        ]
        assert rows(reports[0].drop("file_id")) == rows(reports[1].drop("file_id"))


def test_column_check_includes_empty_and_header_only_files(spark):
    files_df = make_text_files_df(spark, "id,note\n1,\nx,a\n,a\n1,a,b\n", "id\n", "")
    report_df = delimited.check_csv_columns(
        files_df, {"id": "bigint", "note": "string"}
    )
    assert rows(report_df) == [
        (1, "id", True, 3, 1, 1, False),
        (1, "note", True, 3, 1, 0, False),
        (2, "id", True, 0, 0, 0, True),
        (2, "note", False, 0, 0, 0, False),
        (3, "id", False, 0, 0, 0, False),
        (3, "note", False, 0, 0, 0, False),
    ]


def test_file_load_is_idempotent(spark, store):
    first_csv = "encounter_id,race\n1,a\n1,a\noops,b\n"
    ingest.load_stay_files(make_text_files_df(spark, first_csv), store)
    for _ in range(2):
        loaded_df = ingest.load_stay_files(
            make_text_files_df(spark, first_csv, "encounter_id\n2\n"), store
        )
        assert rows(loaded_df, "file_id", "encounter_id") == [(1, 1), (1, 1), (2, 2)]
    assert rows(store.read("quarantined_lines")) == [
        (1, "not_an_integer:encounter_id", "oops,b")
    ]


@pytest.mark.parametrize("encoding", ["iso-8859-1", "cp1252", "utf-16"])
def test_ingests_code_dictionary_from_storage(spark, tmp_path, encoding):
    content = (
        '\nany\theader\r\n001\t "Café" \tshort\tremark\tmore\r\n\r\n002\n\t\tonly short'
    )
    (tmp_path / "codes.txt").write_bytes(content.encode(encoding))
    loaded_df = ingest_code_dictionary(
        spark, "unused", encoding=encoding, files_path=str(tmp_path)
    )
    assert rows(loaded_df.drop("file_id")) == [
        ("001", ' "Café" ', "short"),
        ("002", None, None),
        (None, None, "only short"),
    ]


FEED_BATCHES = [
    [
        make_message(1, 20, hour=5, race=None),
        make_message(2, 40, hour=1),
        make_message(2, 40, hour=1),
    ],
    [
        make_message(3, 20, hour=2, race="stale"),
        make_message(4, 40, hour=1, race="tie"),
    ],
    [make_message(5, 5, hour=9, race="missed")],
]


@pytest.mark.parametrize("order", [(0, 1, 2, 0), (2, 1, 1, 0)])
def test_merge_is_order_independent_and_idempotent(spark, store, order):
    export_df = table(
        spark, "encounters", [make_stay(10), make_stay(10), make_stay(20)]
    )
    for batch_index in order:
        stays_table = ingest.get_or_create_current_stays(export_df, store)
        ingest.merge_messages(
            stays_table, table(spark, "encounter_feed", FEED_BATCHES[batch_index])
        )
    assert rows(stays_table.read(), "encounter_id", "race", "feed_id") == [
        (5, "missed", 5),
        (10, "Other", None),
        (20, None, 1),
        (40, "tie", 4),
    ]


def test_late_and_reassigned_stays_update_subsequent_prior_counts(spark, store):
    patient_by_stay = {10: 1, 20: 1, 30: 2, 40: 3, 50: 3, 60: None}
    export_df = table(
        spark,
        "encounters",
        [
            make_stay(key, patient_nbr=patient)
            for key, patient in patient_by_stay.items()
        ],
    )
    counts_table = ingest.get_or_create_prior_counts(export_df, store)

    def refresh(*messages):
        return rows(
            ingest.refresh_prior_counts(
                counts_table, table(spark, "encounter_feed", messages)
            )
        )

    reassignment = make_message(1, 10, hour=5, patient_nbr=2)
    assert refresh(reassignment) == [(20, 1, False, 1, 0), (30, 2, False, 0, 1)]
    assert refresh(reassignment, make_message(2, 10, hour=4, patient_nbr=3)) == []
    assert refresh(
        make_message(3, 45, patient_nbr=3), make_message(4, 20, patient_nbr=None)
    ) == [
        (20, None, False, 0, None),
        (45, 3, True, None, 1),
        (50, 3, False, 1, 2),
    ]
    stored_counts = dict(
        rows(counts_table.read(), "encounter_id", "prior_readmissions")
    )
    assert stored_counts == {10: 0, 20: None, 30: 1, 40: 0, 45: 1, 50: 2, 60: None}
