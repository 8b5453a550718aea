"""File ingestion and incremental upserts into the stay tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, to_json, when, xxhash64

from riskframe.operators.history import with_prior_count
from riskframe.operators.joins import Lookup
from riskframe.operators.sieve import deduplicate_rows, split_by_bloom_filter
from riskframe.operators.versions import get_latest_versions, filter_newer_versions
from riskframe.readmission import (
    PATIENT_KEY,
    PRIOR_STAYS,
    STAY_KEY,
    STAY_COLUMNS,
    STAY_TYPES,
    VERSION_COLUMNS,
)
from riskframe.sources import delimited
from riskframe.sources.keyed import KeyedTable
from riskframe.sources.store import TableStore

# The leading fields of a dictionary file, in file order.
DICTIONARY_COLUMNS = ("diagnosis", "long_text", "short_text")
DICTIONARY_ENCODING = "iso-8859-1"

_NULL_VERSION_EXPRS = ("bigint(NULL) AS feed_id", "timestamp(NULL) AS recorded_at")


def load_stay_files(files: DataFrame, store: TableStore) -> DataFrame:
    """Parse CSV files, given as ``file_id`` and ``content``, and append them to ``loaded_stays``.

    Malformed lines go to ``quarantined_lines``. Files already in ``loaded_files`` are skipped,
    so loading is idempotent. Returns all stays loaded so far.
    """
    if "loaded_files" in store:
        new_file_ids = files.select("file_id").join(
            store.read("loaded_files"), "file_id", "left_anti"
        )
        files = Lookup.of(new_file_ids).join(files, ["file_id"], "left_semi")
    with store.transaction():
        parsed = delimited.parse_csv(files, STAY_TYPES)
        _write_parsed_lines(
            parsed, store, "loaded_stays", "quarantined_lines", append=True
        )
        store.append("loaded_files", files.select("file_id"))
    return store.read("loaded_stays")


def load_stay_export(
    path: str,
    store: TableStore,
    table: str = "exported_stays",
    quarantine: str = "quarantined_export_lines",
) -> DataFrame:
    """Overwrite ``table`` from CSV files with headers at a file path, directory or glob.

    Malformed lines go to ``quarantine`` with their source file and rejection reason.
    """
    parsed = delimited.read_csv(store.spark, path, STAY_TYPES)
    _write_parsed_lines(parsed, store, table, quarantine, append=False)
    return store.read(table)


def deduplicate_stays_by_id(stays: DataFrame) -> DataFrame:
    """Return one row per stay id, as required for building features.

    Source files may have missing or duplicate ids; validation reports both. Rows with a null id
    cannot be ordered in a patient's history and are dropped. Conflicts are resolved by content hash.
    """
    keyed_stays = stays.select(*STAY_COLUMNS).dropna(subset=STAY_KEY)
    hashed = keyed_stays.withColumn("content", xxhash64(to_json(struct("*"))))
    return get_latest_versions(hashed, STAY_KEY, ["content"]).drop("content")


def read_stored_stays(store: TableStore) -> DataFrame:
    """Read the current stays table, falling back to deduplicated loaded or exported stays."""
    if (current_table := get_current_stays_table(store)).exists():
        return current_table.read().select(*STAY_COLUMNS)
    for name in ("loaded_stays", "exported_stays"):
        if name in store:
            return deduplicate_stays_by_id(store.read(name))
    raise LookupError(f"No stays have been stored in {store.root}")


def load_dictionary(
    files: DataFrame, store: TableStore, encoding: str = DICTIONARY_ENCODING
) -> DataFrame:
    """Overwrite ``diagnosis_codes`` with entries from tab-separated files, and return it."""
    entries = delimited.parse_tab_separated(files, DICTIONARY_COLUMNS, encoding)
    return store.replace("diagnosis_codes", entries)


def get_current_stays_table(store: TableStore) -> KeyedTable:
    """Return the table that holds the current version of every stay."""
    return KeyedTable(store, "current_stays", [STAY_KEY])


def get_or_create_current_stays(export: DataFrame, store: TableStore) -> KeyedTable:
    """Return the current stays table, initializing it from ``export`` if it does not exist."""
    table = get_current_stays_table(store)
    if not table.exists():
        stays = deduplicate_rows(export.select(*STAY_COLUMNS), STAY_KEY)
        table.upsert(stays.selectExpr("*", *_NULL_VERSION_EXPRS))
    return table


def merge_messages(
    stays_table: KeyedTable, messages: DataFrame, resolved: bool = False
) -> None:
    """Atomically upsert new, late-arriving and corrected stays. Stale versions are ignored.

    Change detection reads only the keys and versions of the stored stays. Set ``resolved`` to skip
    it when the messages come from :func:`resolve_messages`.
    """
    existing = stays_table.read()
    changes = messages if resolved else _detect_changes(messages, existing)
    stays_table.upsert(changes.select(existing.columns))


def get_or_create_prior_counts(export: DataFrame, store: TableStore) -> KeyedTable:
    """Return the prior-stay counts table, initializing it from ``export`` if it does not exist."""
    table = KeyedTable(store, "prior_counts", [STAY_KEY])
    if not table.exists():
        counts = with_prior_count(
            export.select(STAY_KEY, PATIENT_KEY), PATIENT_KEY, STAY_KEY, PRIOR_STAYS
        )
        table.upsert(counts.selectExpr("*", *_NULL_VERSION_EXPRS))
    return table


def resolve_messages(counts_table: KeyedTable, messages: DataFrame) -> DataFrame:
    """Return the messages that change the counts table, with their ``previous`` patient and count.

    The result is materialized once and can be reused for any table with the same stay versions.
    """
    changes = _detect_changes(messages, counts_table.read(), PATIENT_KEY, PRIOR_STAYS)
    return TableStore(messages.sparkSession).replace("changed", changes)


def refresh_prior_counts(
    counts_table: KeyedTable, messages: DataFrame, resolved: bool = False
) -> DataFrame:
    """Apply messages to the counts table, and return stays that are new or whose count changed.

    Counts are recomputed only for patients with an added, removed or corrected stay. Additional
    table columns come from the messages; for other stays they are read only if the count changed.
    Set ``resolved`` when the messages come from :func:`resolve_messages`.
    """
    existing = counts_table.read()
    incoming = messages.select(
        [name for name in existing.columns if name != PRIOR_STAYS]
    )
    scratch = TableStore(existing.sparkSession)
    changes = messages if resolved else resolve_messages(counts_table, incoming)
    affected_patients = changes.selectExpr(
        f"explode(array({PATIENT_KEY}, previous.{PATIENT_KEY})) AS {PATIENT_KEY}"
    )
    unchanged_stays = (
        _filter_stays_by_patients(
            affected_patients,
            existing.select(STAY_KEY, PATIENT_KEY, PRIOR_STAYS),
            scratch,
        )
        .join(changes.select(STAY_KEY), STAY_KEY, "left_anti")
        .selectExpr(
            STAY_KEY, PATIENT_KEY, "false AS is_new", f"{PRIOR_STAYS} AS old_prior"
        )
        .withColumn("is_changed", lit(False))
    )
    affected_stays = changes.selectExpr(
        *incoming.columns,
        "previous IS NULL AS is_new",
        f"previous.{PRIOR_STAYS} AS old_prior",
        "true AS is_changed",
    ).unionByName(unchanged_stays, allowMissingColumns=True)
    count_changed = f"is_new OR old_prior IS DISTINCT FROM {PRIOR_STAYS}"
    recounted = with_prior_count(
        scratch.replace("affected", affected_stays), PATIENT_KEY, STAY_KEY, PRIOR_STAYS
    )
    # Partition by is_changed so that reading one kind of update prunes the other.
    updates = recounted.filter(f"is_changed OR {count_changed}")
    updates = scratch.replace("updates", updates, partition_by=["is_changed"])
    count_only_updates = updates.filter("NOT is_changed").select(
        STAY_KEY, PATIENT_KEY, PRIOR_STAYS
    )
    candidates, _ = split_by_bloom_filter(
        existing.drop(PRIOR_STAYS), count_only_updates, [STAY_KEY]
    )
    refreshed_stays = candidates.join(count_only_updates, [STAY_KEY, PATIENT_KEY])
    counts_table.upsert(
        updates.filter("is_changed")
        .select(existing.columns)
        .unionByName(refreshed_stays)
    )
    return updates.filter(count_changed).selectExpr(
        STAY_KEY, PATIENT_KEY, "is_new", "old_prior", f"{PRIOR_STAYS} AS new_prior"
    )


def _detect_changes(
    messages: DataFrame, existing: DataFrame, *previous_columns: str
) -> DataFrame:
    """Return messages that change ``existing``, with ``previous_columns`` of the replaced rows."""
    candidates, _ = split_by_bloom_filter(
        existing.select(STAY_KEY, *VERSION_COLUMNS, *previous_columns),
        messages,
        [STAY_KEY],
    )
    return filter_newer_versions(messages, candidates, STAY_KEY, VERSION_COLUMNS)


def _filter_stays_by_patients(
    patients: DataFrame, stays: DataFrame, scratch: TableStore
) -> DataFrame:
    """Filter ``stays`` to the given patients in a single scan."""
    patient_lookup = Lookup.of(patients.dropna().distinct())
    if not patient_lookup.is_small:
        # The join counts, samples and shuffles its input, so prefilter to rows that may match.
        candidates, _ = split_by_bloom_filter(
            stays, patient_lookup.table, [PATIENT_KEY]
        )
        stays = scratch.replace("candidates", candidates)
    return patient_lookup.join(stays, [PATIENT_KEY], "left_semi")


def _write_parsed_lines(
    parsed: DataFrame,
    store: TableStore,
    valid_table: str,
    quarantine_table: str,
    append: bool,
) -> None:
    columns_by_table = {
        valid_table: ["file_id", *STAY_COLUMNS],
        quarantine_table: ["file_id", "reason", "line"],
    }
    store.route(
        parsed,
        when(col("reason").isNull(), valid_table).otherwise(quarantine_table),
        columns_by_table,
        append,
    )
