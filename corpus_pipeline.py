"""From raw documents to token ids: filter, deduplicate, decontaminate and tokenise a corpus.

Run with ``spark-submit corpus_pipeline.py DATA OUT``. ``DATA`` contains the Parquet tables
``documents``, ``labels`` and ``benchmark``. Each stage is checkpointed under ``OUT``, so losing an
executor does not recompute earlier stages, and an interrupted run resumes where it stopped.

Every stage handles nulls in any column, texts of any length, duplicate rows and empty tables. The
logic depends only on ``doc_id`` and ``text``; columns outside the document schema are dropped.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, size, when

from riskframe.llm import bpe, plans
from riskframe.llm.decontamination import measure_contamination
from riskframe.llm.line_dedup import remove_repeated_lines
from riskframe.llm.simhash import drop_near_duplicates
from riskframe.runtime import build_session, new_scratch_path, repartition_if_small
from riskframe.sources.store import TableStore

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on ``labels``. Empty texts are kept."""
    scored = plans.toxicity_model(spark, sf_dir).score(
        repartition_if_small(_select_document_columns(docs))
    )
    is_non_toxic = (col("score") < plans.TOXIC_SCORE) | (col("n_windows") == 0)
    return _select_document_columns(scored.filter(is_non_toxic))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines from all but their latest document. Rows are kept even if empty."""
    deduplicated = remove_repeated_lines(_select_document_columns(docs), keep="last")
    if "n_chars" in deduplicated.columns:
        length = when(col("n_dropped") > 0, F.length("text")).otherwise(col("n_chars"))
        deduplicated = deduplicated.withColumn("n_chars", length)
    return _select_document_columns(deduplicated)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per SimHash group, with the smallest id. Texts without words form one group."""
    return drop_near_duplicates(
        _select_document_columns(docs), shingle_words=3, max_distance=2
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text. Empty texts are kept."""
    benchmark = plans.read_corpus_table(spark, sf_dir, "benchmark")
    return _select_document_columns(
        measure_contamination(_select_document_columns(docs), benchmark).filter(
            "NOT contaminated"
        )
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids``, their count, and whether they decode to the original text.

    Null text is encoded as an empty string.
    """
    texts = docs.select("doc_id", "text")
    return bpe.encode(
        texts, plans.default_tokenizer(), decoded_column="decoded"
    ).select(
        "doc_id",
        "token_ids",
        size("token_ids").cast("long").alias("n_tokens"),
        expr("decoded = coalesce(text, '') AS round_trips"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage is saved as a table in ``output_dir``. Stages whose output already exists are
    skipped, so use a separate directory for each corpus.
    """
    store = TableStore(spark, output_dir or new_scratch_path(spark, "corpus"))
    docs = plans.read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if name not in store:
            store.replace(name, stage(spark, docs, sf_dir))
        docs = store.read(name)
    return docs


def _select_document_columns(docs: DataFrame) -> DataFrame:
    return docs.select(*(name for name in DOCUMENT_COLUMNS if name in docs.columns))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    arguments = parser.parse_args()
    tokens = run(build_session(), arguments.data_dir, arguments.output_dir)
    tokens.agg(count("*").alias("documents"), F.sum("n_tokens").alias("tokens")).show()
