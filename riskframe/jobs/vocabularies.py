"""Export the allowed values (vocabularies) of request form fields as CSV files."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from riskframe.operators.ordering import with_rank
from riskframe.operators.reshape import value_counts
from riskframe.readmission import DEMOGRAPHICS, DIAGNOSES
from riskframe.runtime import run_concurrently, checkpoint_to_shared_dir
from riskframe.sources.store import TableStore

# Number of diagnosis codes listed in the request form.
DEFAULT_TOP_CODES = 100


def export_vocabularies(
    stays: DataFrame, store: TableStore, codes: int = DEFAULT_TOP_CODES
) -> None:
    """Overwrite ``valid_diag`` (the most frequent codes) and each demographic ``valid_<column>``."""
    export_vocabularies_from_counts(
        checkpoint_to_shared_dir(value_counts(stays, [*DIAGNOSES, *DEMOGRAPHICS])),
        store,
        codes,
    )


def export_vocabularies_from_counts(
    counts: DataFrame, store: TableStore, codes: int = DEFAULT_TOP_CODES
) -> None:
    """Like :func:`export_vocabularies`, but use precomputed diagnosis and demographic counts."""

    def select_counts(name: str, *columns: str) -> DataFrame:
        column_counts = counts.filter(
            col("column_name").isin(*columns) & col("category").isNotNull()
        )
        return column_counts.withColumnRenamed("category", name)

    totals = (
        select_counts("diag", *DIAGNOSES)
        .groupBy("diag")
        .agg(expr("sum(row_count) AS total_ct"))
    )
    vocabularies = {
        "diag": totals.orderBy(desc("total_ct"), "diag").limit(codes),
        **{
            name: select_counts(name, name).select(name).orderBy(name)
            for name in DEMOGRAPHICS
        },
    }
    write_csv = partial(store.replace, file_format="csv")
    with store.transaction():
        run_concurrently(
            store.spark,
            [partial(write_csv, f"valid_{n}", df) for n, df in vocabularies.items()],
        )


def read_vocabularies(store: TableStore) -> DataFrame:
    """Read all exported vocabularies into one DataFrame, numbering entries in display order."""

    def read_vocabulary(vocabulary: str) -> DataFrame:
        # Vocabularies contain no nulls, so any null read from CSV was written as an empty string.
        entries_df = (
            store.read(f"valid_{vocabulary}")
            .withColumnRenamed(vocabulary, "entry")
            .fillna("")
        )
        return entries_df.select(lit(vocabulary).alias("vocabulary"), "*")

    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    combined = reduce(union_by_name, map(read_vocabulary, ["diag", *DEMOGRAPHICS]))
    return with_rank(combined, ["vocabulary"], [desc("total_ct"), "entry"], "entry_no")
