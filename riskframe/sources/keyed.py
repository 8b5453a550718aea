"""Merge-on-read upserts that avoid rewriting the whole table for every batch."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.operators.sieve import bloom_anti_join
from riskframe.runtime import checkpoint_to_shared_dir
from riskframe.sources import files
from riskframe.sources.store import TableStore


class KeyedTable:
    """A table with one row per non-null key, stored as a base table and a delta of changed rows.

    An upsert rewrites only the delta. Once the delta exceeds ``compact_above`` times the size
    of the base in bytes, the next upsert compacts it into the base.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        keys: Sequence[str],
        compact_above: float = 0.25,
    ):
        self.store = store
        self.name = name
        self.keys = list(keys)
        self._changed = f"{name}_changed"
        self._compact_above = compact_above

    def exists(self) -> bool:
        """Return whether the table exists in the store."""
        return self.name in self.store

    def revision(self) -> str:
        """Return an identifier for the current snapshot, which changes on every upsert."""
        latest_table = self._changed if self._has_changes() else self.name
        return self.store.folders(latest_table)[-1].removeprefix(self.store.root)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        base_df = self.store.read(self.name)
        if not self._has_changes():
            return base_df
        return self._overlay(base_df, self.store.read(self._changed))

    def upsert(self, df: DataFrame) -> None:
        """Insert rows with new keys and replace existing ones. ``df`` is evaluated exactly once."""
        with self.store.transaction():
            if not self.exists():
                self.store.replace(self.name, df)
            elif not self._has_changes():
                self.store.replace(self._changed, df)
            else:
                self._store_changes(
                    self._overlay(
                        self.store.read(self._changed), checkpoint_to_shared_dir(df)
                    )
                )

    def _store_changes(self, delta_df: DataFrame) -> None:
        if self._bytes(self._changed) <= self._compact_above * self._bytes(self.name):
            self.store.replace(self._changed, delta_df)
        else:
            self.store.replace(
                self.name, self._overlay(self.store.read(self.name), delta_df)
            )
            self.store.forget(self._changed)

    def _has_changes(self) -> bool:
        return self._changed in self.store

    def _overlay(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return bloom_anti_join(existing_df, updates_df, self.keys).unionByName(
            updates_df
        )

    def _bytes(self, name: str) -> int:
        return sum(
            files.size_in_bytes(self.store.spark, path)
            for path in self.store.folders(name)
        )
