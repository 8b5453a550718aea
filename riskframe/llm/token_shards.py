"""Store a corpus as a single stream of token ids in grammar-compressed shards.

The output folder contains two Parquet tables. ``shards`` has one row per group of consecutive whole
documents, with their ids and lengths, a :class:`~riskframe.llm.grammar.Grammar` of their tokens,
and the shard's ``offset`` within its ``part``, the range partition written by one task. ``parts``
holds ``part_start``, the offset of each partition in the full stream. It is written last, so a
folder without it is incomplete.
"""

import json
import os
from collections.abc import Iterator
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    greatest,
    least,
    lit,
    spark_partition_id,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from riskframe.llm import arrays, grammar
from riskframe.llm.bpe import get_token_bytes
from riskframe.llm.corpus import KEY_COLUMNS, Corpus, from_null_safe_id
from riskframe.llm.grammar import Grammar
from riskframe.llm.word_memo import WordMemo, require_byte_level
from riskframe.runtime import create_small_df

_SHARD_SCHEMA = (
    "part int, offset long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    + grammar.SCHEMA
)
_PART_SCHEMA = "part int, part_start long"
_CHUNK_BYTES = 8 << 20
_PHRASE_WORDS = 64

# Shards are large rows. Small row groups keep readers from loading hundreds of them at once.
_WRITE_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    eos_token_id: int,
    max_shard_tokens: int = 1 << 19,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> None:
    """Tokenise each text in full, append ``eos_token_id``, and write shards ordered by document id.

    A null or empty text produces only the EOS token, and a document longer than
    ``max_shard_tokens`` gets its own shard. Null ids sort first. All rows are written, including
    duplicates; ties on id are broken by a hash of the text. Other columns are ignored, and an empty
    input produces an empty stream. Fails if the folder already contains shards.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    require_byte_level(json.loads(tokenizer_json))
    tokenizer_broadcast = spark.sparkContext.broadcast({"file": tokenizer_json})
    schema = to_arrow_schema(StructType.fromDDL(_SHARD_SCHEMA))

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in arrays.chunk_batches(batches, "text", _CHUNK_BYTES):
            tokens = WordMemo.of_worker(
                tokenizer_broadcast, _build_tokenizer_cache
            ).encode(batch["text"])
            token_counts = arrays.get_list_lengths(tokens)
            for shard in arrays.chunk_by_size(token_counts + 1, max_shard_tokens):
                token_ids = np.insert(
                    arrays.flatten_lists(tokens[shard]),
                    np.cumsum(token_counts[shard]),
                    eos_token_id,
                )
                record = {
                    "part": batch["part"][0].as_py(),
                    "offset": offset,
                    "n_tokens": len(token_ids),
                    "doc_ids": batch["id"][shard].to_numpy(),
                    "doc_tokens": token_counts[shard].astype(np.int64) + 1,
                }
                yield pa.RecordBatch.from_pylist(
                    [record | Grammar.of(token_ids).to_record()], schema
                )
                offset += len(token_ids)

    (
        Corpus.of(docs, text_column, id_column)
        .rows.select(*KEY_COLUMNS, "text")
        .repartitionByRange(*KEY_COLUMNS)
        .sortWithinPartitions(*KEY_COLUMNS)
        .select("id", "text", spark_partition_id().alias("part"))
        .mapInArrow(build_shards, _SHARD_SCHEMA)
        .write.options(**_WRITE_OPTIONS)
        .parquet(f"{folder}/shards")
    )
    # This collects only one row per write task.
    partition_totals = (
        _read_shards(spark, folder).groupBy("part").sum("n_tokens").collect()
    )
    partition_offsets, start = [], 0
    for partition_id, num_tokens in sorted(partition_totals):
        partition_offsets.append({"part": partition_id, "part_start": start})
        start += num_tokens
    create_small_df(spark, partition_offsets, _PART_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/parts"
    )


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for each stored document.

    ``start`` is the document's token offset in the stream. ``ids`` holds its token ids, including
    the EOS token, as little-endian unsigned 32-bit integers.
    """

    def decompress_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in _records(batches):
            offsets = arrays.lengths_to_offsets(shard["doc_tokens"])
            token_ids = Grammar.from_record(shard).extract(0, shard["n_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": arrays.split_bytes(token_ids, offsets).cast(pa.binary()),
                }
            )

    schema = "doc_id long, start long, n_tokens long, ids binary"
    docs = _read_shards_with_offsets(spark, folder).mapInArrow(
        decompress_documents, schema
    )
    return docs.withColumn("doc_id", from_null_safe_id(col("doc_id")))


def read_range(spark: SparkSession, folder: str, start: int, stop: int) -> DataFrame:
    """Read the token range ``[start, stop)`` as a row of ``start`` and ``ids`` per shard."""

    def decompress_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in _records(batches):
            overlap_start = max(start, shard["start"])
            token_ids = Grammar.from_record(shard).extract(
                overlap_start - shard["start"], stop - shard["start"]
            )
            yield pa.record_batch(
                {"start": [overlap_start], "ids": [token_ids.tobytes()]}
            )

    shard_end = col("start") + col("n_tokens")
    overlaps_range = greatest("start", lit(start)) < least(shard_end, lit(stop))
    return (
        _read_shards_with_offsets(spark, folder)
        .where(overlaps_range)
        .mapInArrow(decompress_range, "start long, ids binary")
    )


def _build_tokenizer_cache(file: str) -> WordMemo:
    # Each task has one core, but by default the tokenizer starts a thread per core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(file)
    tokenizer.no_padding()
    tokenizer.no_truncation()
    special_tokens = tuple(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    token_lengths = np.array(
        [len(token_bytes) for token_bytes in get_token_bytes(json.loads(file))]
    )

    def encode_words(words: list[str]) -> pa.ListArray:
        # The tokenizer has a fixed overhead per input, so join words that tokenise independently
        # into phrases. Token byte lengths are then used to map the ids back to their words.
        phrase_starts = [
            i
            for i, word in enumerate(words)
            if i % _PHRASE_WORDS == 0
            or not (word[0] == " " and word[1:2].isalnum())
            or word.startswith(special_tokens, 1)
        ]
        phrases = [
            "".join(words[start:end])
            for start, end in pairwise([*phrase_starts, len(words)])
        ]
        encodings = tokenizer.encode_batch_fast(phrases, add_special_tokens=False)
        token_ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        _, offsets = arrays.flatten_bytes(pa.array(words, pa.large_binary()))
        return arrays.to_list_array(
            token_ids,
            np.searchsorted(
                arrays.lengths_to_offsets(token_lengths[token_ids]), offsets
            ),
        )

    return WordMemo(encode_words, special_tokens)


def _read_shards(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(f"{folder}/shards")


def _read_shards_with_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards and add each shard's offset in the full stream as ``start``.

    The ``parts`` table has one row per write task, so it is small enough to broadcast.
    """
    partitions_df = spark.read.schema(_PART_SCHEMA).parquet(f"{folder}/parts")
    shards_df = _read_shards(spark, folder).join(broadcast(partitions_df), "part")
    return shards_df.withColumn("start", col("part_start") + col("offset"))


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield from batch.slice(row_index, 1).to_pylist()
