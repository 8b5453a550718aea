"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random

import pyarrow.parquet as pq

from riskframe.runtime import create_small_df

# Names that collide with the operators' internal or output columns.
CONFLICTING_COLUMNS = (
    "id",
    "version",
    "words",
    "hashes",
    "lines",
    "counts",
    "other_0",
    "N_WORDS",
    "score",
)


def make_documents(spark, rows, clashing=False):
    """Create a DataFrame from ``(doc_id, text)`` pairs, optionally adding ``CONFLICTING_COLUMNS``."""
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    docs_df = create_small_df(spark, records, "doc_id long, text string").repartition(3)
    return with_conflicting_columns(docs_df) if clashing else docs_df


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in CONFLICTING_COLUMNS))


def random_text(seed, n_words, vocab_size=50_000):
    """Generate random text. Different seeds share no passages unless the vocabulary is tiny."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(n_words))


def edge_case_rows(text):
    """Build edge cases from ``text``: null and empty texts, null IDs, and duplicate rows and IDs."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n "),
        (903, text),
        (903, text),
        (903, f"{text} zwölf 😀"),
        (None, text),
        (None, None),
        (-5, f"É {text}"),
    ]


def read_sample_table(data_dir, name, *columns):
    table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def sort_rows(rows):
    """Sort rows in a deterministic, null-safe order for comparing unordered results."""
    return sorted(map(tuple, rows), key=repr)
