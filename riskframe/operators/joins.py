"""Join a large, skewed table to a lookup table whose size is not known in advance."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from riskframe.operators.skew import KeySample
from riskframe.runtime import checkpoint_to_shared_dir, create_small_df

# Session setting: the broadcast threshold for lookup tables, in bytes of serialized JSON.
BROADCAST_BYTES_SETTING = "riskframe.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20


@dataclass(frozen=True)
class Lookup:
    """A lookup table that uses a broadcast join when small and a salted join otherwise."""

    table: DataFrame
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Checkpoint the table and compare its size with the broadcast threshold."""
        max_bytes = table.sparkSession.conf.get(
            BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
        )
        checkpointed = checkpoint_to_shared_dir(table)
        [(size_bytes,)] = checkpointed.selectExpr(
            "sum(octet_length(to_json(struct(*))))"
        ).collect()
        return cls(checkpointed, (size_bytes or 0) <= int(max_bytes))

    def narrowed(self, transform: Callable[[DataFrame], DataFrame]) -> "Lookup":
        """Apply a filter or projection to the lookup without recomputing its size."""
        return Lookup(transform(self.table), self.is_small)

    def join(self, df: DataFrame, on: Sequence[str], how: str = "left") -> DataFrame:
        """Join ``df`` to the table: ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if self.is_small:
            return df.join(broadcast(self.table), list(on), how)
        return salted_join(df, self.table, on, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join, salting each hot key of ``df`` in proportion to its row count.

    Only ``lookup_df`` rows with a hot key are replicated. The salt hashes the whole row and its
    input partition ID, so duplicate rows are spread too and task retries produce the same salts.
    """
    keyed = df.withColumn("_key", xxhash64(*on))
    hot_keys = KeySample.of(keyed, ["_key"]).hot_values("_key")
    if not hot_keys:
        return df.join(lookup_df, list(on), how)
    records = [
        {"_key": key, "_salts": partitions + 1} for key, partitions in hot_keys.items()
    ]
    salt_counts = broadcast(
        create_small_df(df.sparkSession, records, "_key bigint, _salts bigint")
    )
    num_salts = coalesce("_salts", lit(1))
    salt = pmod(xxhash64(spark_partition_id(), *df.columns), num_salts)
    salted = keyed.join(salt_counts, "_key", "left").select(
        *df.columns, salt.alias("_salt")
    )
    replicated = (
        lookup_df.withColumn("_key", xxhash64(*on))
        .join(salt_counts, "_key", "left")
        .select(
            *lookup_df.columns, explode(sequence(lit(0), num_salts - 1)).alias("_salt")
        )
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")
