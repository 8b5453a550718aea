"""Track the latest version of each row in a stream that contains corrections."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

from riskframe.operators.versions import get_latest_versions, filter_newer_versions
from riskframe.runtime import checkpoint_to_shared_dir
from riskframe.sources.store import TableStore

# The keys of a micro-batch are covered by at most 2 ** _RANGE_BITS + 1 ranges.
_RANGE_BITS = 6
_MAX_FOLDERS = 200


def net_changes(
    batch_df: DataFrame,
    store: TableStore,
    table_name: str,
    key: str,
    version_columns: Sequence[str],
) -> DataFrame:
    """Return a micro-batch's changelog, with the input columns plus a ``weight`` column.

    The current row for an integer ``key`` is the one with the highest ``version_columns``. A new
    current row has weight 1 and the row it supersedes is retracted with weight -1, so weighted
    sums remain accurate after corrections. Stale and duplicate rows produce no output.

    New current rows are appended to ``table_name``, sorted by key. A correction therefore writes
    one row, and Parquet statistics let the lookup skip unrelated row groups. Once the table
    exceeds ``_MAX_FOLDERS`` directories, it is compacted to remove superseded rows.
    """
    incoming_df = checkpoint_to_shared_dir(
        get_latest_versions(batch_df, key, version_columns)
    )
    stored_df = store.read(table_name) if table_name in store else incoming_df.limit(0)
    candidates_df = get_latest_versions(
        stored_df.filter(_build_key_range_filter(incoming_df, key)),
        key,
        version_columns,
    )
    changes_df = checkpoint_to_shared_dir(
        filter_newer_versions(incoming_df, candidates_df, key, version_columns)
    )
    with store.transaction():
        store.append(table_name, _sort_by_key(changes_df.drop("previous"), key))
        if len(store.folders(table_name)) > _MAX_FOLDERS:
            latest_df = get_latest_versions(
                store.read(table_name), key, version_columns
            )
            store.replace(table_name, _sort_by_key(latest_df, key))
    retractions_df = changes_df.filter("previous IS NOT NULL").selectExpr(
        "previous.*", "-1L AS weight"
    )
    return changes_df.selectExpr("* EXCEPT (previous)", "1L AS weight").unionByName(
        retractions_df
    )


def _build_key_range_filter(df: DataFrame, key: str) -> Column:
    """Build a range filter that covers every key in ``df`` and supports predicate pushdown."""
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    shift = (
        0 if min_key is None else max(0, (max_key - min_key).bit_length() - _RANGE_BITS)
    )
    ranges = df.groupBy(shiftright(key, shift)).agg(F.min(key), F.max(key)).collect()
    return reduce(
        lambda a, b: a | b, (col(key).between(*r[1:]) for r in ranges), lit(False)
    )


def _sort_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.repartitionByRange(key).sortWithinPartitions(key)
