"""Finding benchmark passages in training documents by winnowing, with built-in functions only.

Of every ``w`` consecutive k-gram hashes the smallest is kept as a fingerprint (Schleimer,
Wilkerson and Aiken, "Winnowing: local algorithms for document fingerprinting", 2003). Two texts
that share ``k + w - 1`` words therefore share a fingerprint. Document and benchmark fingerprints
are joined, each hit is extended left and right to the window that it may belong to, and that
stretch is compared word for word.
"""

import string
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    explode_outer,
    expr,
    greatest,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
)

from riskframe.llm.corpus import KEY_COLUMNS, Corpus
from riskframe.operators.joins import Lookup

# Digits, ASCII letters and everything beyond ASCII.
_WORD = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"
_BITMAP_WORDS = 1 << 20


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    gram_words: int = 6,
    min_hit_percent: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Measure how much of each document is taken from the items (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or all words of a shorter one, with
    A-Z lower-cased. Every row gains ``n_words``, ``n_hit`` (its words inside any occurrence of a
    window), ``item_ids`` (the items of those windows, as sorted strings) and ``contaminated``
    (some words are hit, and at least ``min_hit_percent`` of them).

    Null and empty texts have no words, and texts of any length are searched whole. An empty
    benchmark hits nothing. Repeated items count once; an item without id hits words but is not
    listed. Each document row is judged by its own text, whether its id is null or repeated.
    Input columns named like a result are replaced.
    """
    if not 1 <= gram_words <= window_words:
        raise ValueError(
            "A k-gram needs at least one word and has to fit into a window"
        )
    corpus = Corpus.of(docs, text_column, id_column)
    windows = Lookup.of(_build_benchmark_windows(benchmark, window_words))
    schemes = _Winnowing.covering(windows.table, gram_words)
    wanted = Lookup.of(
        reduce(DataFrame.union, (s.window_prints(windows.table) for s in schemes))
    )
    prints = _fingerprint_documents(corpus.rows, schemes, window_words)
    if not wanted.is_small:
        prints = _prefilter_fingerprints(prints, wanted.table)
    hits = _aggregate_hits_by_document(
        _expand_hits_to_passages(wanted.join(prints, ["fingerprint"], "inner")), windows
    )

    counted = coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("long")
    rows = corpus.rows.withColumn("n_words", counted).join(hits, KEY_COLUMNS, "left")
    n_words = col("n_words")
    n_hit = coalesce("n_hit", lit(0))
    results = {
        "n_words": n_words,
        "n_hit": n_hit,
        "item_ids": coalesce("item_ids", array().cast("array<string>")),
        "contaminated": (n_hit > 0) & (100 * n_hit >= min_hit_percent * n_words),
    }
    return corpus.restore(rows, results)


@dataclass(frozen=True)
class _Winnowing:
    """Fingerprints of ``gram`` words that find the windows of ``shortest`` to ``longest`` words."""

    gram: int
    shortest: int
    longest: int

    @classmethod
    def covering(cls, windows: DataFrame, gram: int) -> list["_Winnowing"]:
        """One scheme for all windows that hold a k-gram, and one for each shorter length."""
        lengths = sorted(
            row.length for row in windows.select("length").distinct().collect()
        )
        usual = [length for length in lengths if length >= gram] or [gram]
        short = [cls(length, length, length) for length in lengths if length < gram]
        return [cls(gram, usual[0], usual[-1]), *short]

    @property
    def selection(self) -> str:
        """SQL for the fingerprints of the word ``hashes``: a hash above 32 bits of position."""
        gram = ", ".join(f"hashes[i + {shift}]" for shift in range(self.gram))
        grams = f"""transform(sequence(0, size(hashes) - {self.gram}),
                              i -> shiftleft(bigint(hash({gram})), 32) + i)"""
        choices = [
            f"grams[i + {shift}]" for shift in range(self.shortest - self.gram + 1)
        ]
        smallest = f"least({', '.join(choices)})" if len(choices) > 1 else choices[0]
        # Passing the k-grams as a lambda argument has them computed once, not for each position.
        minima = f"""transform(array({grams}), grams ->
                       transform(sequence(0, size(grams) - {len(choices)}), i -> {smallest}))[0]"""
        return f"if(size(hashes) >= {self.shortest}, array_distinct({minima}), array())"

    def window_prints(self, windows: DataFrame) -> DataFrame:
        """The first fingerprint of each window, with the ways to extend it to a window.

        Listing the ways rather than the windows keeps one row per fingerprint, however many
        items share a phrase.
        """
        return (
            windows.filter(col("length").between(self.shortest, self.longest))
            .select("length", _hash_words(split("passage", " ")))
            .select(
                "length", explode(expr(f"slice({self.selection}, 1, 1)")).alias("pick")
            )
            .select("length", *_unpack_fingerprint("pick"))
            .groupBy("fingerprint")
            .agg(
                collect_set(struct(col("position").alias("lead"), "length")).alias(
                    "ways"
                )
            )
        )


def _tokenize(text: Column) -> Column:
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowered, lit(_WORD), 0)


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: F.hash(word)).alias("hashes")


def _unpack_fingerprint(pick: str) -> list[Column]:
    return [
        shiftright(pick, 32).alias("fingerprint"),
        col(pick).bitwiseAND(0xFFFFFFFF).cast("int").alias("position"),
    ]


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """The distinct windows of each item, as ``passage``, ``length`` and ``item_id``."""
    items = benchmark.select(
        col("item_id").cast("string"),
        _tokenize(col("text").cast("string")).alias("words"),
    )
    return (
        items.filter("size(words) > 0")
        .withColumn("length", least(size("words"), lit(window_words)))
        .withColumn("first", explode(expr("sequence(1, size(words) - length + 1)")))
        .selectExpr(
            "array_join(slice(words, first, length), ' ') AS passage",
            "length",
            "item_id",
        )
        .distinct()
    )


def _fingerprint_documents(
    rows: DataFrame, schemes: list[_Winnowing], reach: int
) -> DataFrame:
    """Every fingerprint with the words ``nearby``, the first of which is word ``origin``.

    Behind a broadcast join, generated code cuts ``nearby`` only for the fingerprints that hit.
    """
    picks = concat(*(expr(scheme.selection) for scheme in schemes))
    return (
        rows.select(*KEY_COLUMNS, _tokenize(col("text")).alias("words"))
        .select("*", _hash_words(col("words")))
        .select(*KEY_COLUMNS, "words", picks.alias("picks"))
        # A plain explode would make the optimiser compute the picks again, to filter on them.
        .select(*KEY_COLUMNS, "words", explode_outer("picks").alias("pick"))
        .select(*KEY_COLUMNS, "words", *_unpack_fingerprint("pick"))
        .withColumn("origin", greatest(col("position") - reach, lit(0)))
        .withColumn("nearby", F.slice("words", col("origin") + 1, 2 * reach))
        .drop("words")
    )


def _prefilter_fingerprints(prints: DataFrame, wanted: DataFrame) -> DataFrame:
    """Drop fingerprints that cannot be wanted before they are shuffled, by a fixed-size bitmap."""
    word = expr(f"pmod(shiftright(fingerprint, 6), {_BITMAP_WORDS})")
    bit = "shiftleft(1L, int(fingerprint & 63))"
    bitmap = wanted.groupBy(word.alias("word")).agg(expr(f"bit_or({bit}) AS bits"))
    probed = prints.withColumn("word", word).join(broadcast(bitmap), "word")
    return probed.filter(f"bits & {bit} != 0").drop("word", "bits")


def _expand_hits_to_passages(hits: DataFrame) -> DataFrame:
    """The stretches around the hits, once per document, with the words at which they start."""
    start = col("position") - col("way.lead")
    length = col("way.length")
    stretch = F.slice("nearby", start - col("origin") + 1, length)
    return (
        hits.withColumn("way", explode("ways"))
        .filter(start >= 0)
        .groupBy(*KEY_COLUMNS, array_join(stretch, " ").alias("passage"))
        .agg(collect_set(start).alias("starts"))
    )


def _aggregate_hits_by_document(stretches: DataFrame, windows: Lookup) -> DataFrame:
    """Keep the stretches that are windows, and count the words that they cover."""
    covered = """flatten(transform(found, f ->
                     flatten(transform(f.starts, s -> sequence(s, s + f.length - 1)))))"""
    return (
        windows.join(stretches, ["passage"], "inner")
        .groupBy(*KEY_COLUMNS)
        .agg(
            collect_set(struct("starts", "length")).alias("found"),
            sort_array(collect_set("item_id")).alias("item_ids"),
        )
        .selectExpr(
            *KEY_COLUMNS,
            f"bigint(size(array_distinct({covered}))) AS n_hit",
            "item_ids",
        )
    )
