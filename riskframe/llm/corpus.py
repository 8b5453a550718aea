"""A document table with standard column names, and helpers to materialize intermediate results."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, when, xxhash64

from riskframe.runtime import new_scratch_path

# Composite key that identifies a document despite duplicate or null ids: ``version`` is a hash of
# its text.
KEY_COLUMNS = ["id", "version"]

_NULL_ID_SENTINEL = -(2**63)


def to_null_safe_id(column: Column) -> Column:
    """Convert an id to a null-safe join and sort key by mapping null to the minimum long."""
    return coalesce(column.cast("long"), lit(_NULL_ID_SENTINEL))


def from_null_safe_id(column: Column) -> Column:
    """Map the sentinel id back to null, reversing :func:`to_null_safe_id`."""
    return when(column != _NULL_ID_SENTINEL, column)


@dataclass(frozen=True)
class Corpus:
    """Documents with ``id``, ``version`` and ``text`` columns, and the rest renamed by position.

    Operators work on ``rows``, where input column names cannot collide with their own, and call
    :meth:`restore` at the end. Rows with the same id and text are duplicates of one document.
    """

    rows: DataFrame
    originals: list[tuple[str, Column]]

    @classmethod
    def of(
        cls, docs: DataFrame, text_column: str, id_column: str | None = None
    ) -> "Corpus":
        """Build a corpus by renaming the columns. Row-wise operators can omit ``id_column``."""
        input_names = [name.lower() for name in docs.columns]
        aliases = [f"other_{i}" for i in range(len(input_names))]
        for source, target in ((text_column, "text"), (id_column, "id")):
            if source is not None:
                if source.lower() not in input_names:
                    raise ValueError(
                        f"There is no column {source} among {docs.columns}"
                    )
                aliases[input_names.index(source.lower())] = target
        df = docs.toDF(*aliases).withColumn("text", F.col("text").cast("string"))
        if id_column is not None:
            df = df.withColumns(
                {"id": to_null_safe_id(F.col("id")), "version": xxhash64("text")}
            )
        columns = [
            from_null_safe_id(F.col(name)) if name == "id" else F.col(name)
            for name in aliases
        ]
        return cls(df, list(zip(docs.columns, columns)))

    def restore(self, df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
        """Select the original columns plus ``results``, which replace columns of the same name."""
        result_cols = {name.lower(): col.alias(name) for name, col in results.items()}
        input_cols = [
            result_cols.pop(name.lower(), col.alias(name))
            for name, col in self.originals
        ]
        return df.select(*input_cols, *result_cols.values())


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet in shared storage and read it back, so it survives executor loss."""
    return _write_and_reload(df, new_scratch_path(df.sparkSession, label))


class IterationCheckpoint:
    """Parquet checkpoint for an iterative computation that retains only the latest version."""

    def __init__(self, label: str):
        self._purpose = label
        self._own_folder: str | None = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``. The DataFrame returned by the previous call becomes unreadable."""
        sc = df.sparkSession.sparkContext
        checkpoint_path = new_scratch_path(df.sparkSession, self._purpose)
        checkpoint_df = _write_and_reload(df, checkpoint_path)
        if self._own_folder:
            previous_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(
                self._own_folder
            )
            previous_path.getFileSystem(sc._jsc.hadoopConfiguration()).delete(
                previous_path, True
            )
        self._own_folder = checkpoint_path
        # Spark only removes shuffle files once their plan is garbage collected, which can be slow.
        sc._jvm.System.gc()
        return checkpoint_df


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
