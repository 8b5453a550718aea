"""Finding credentials in text by known patterns and by entropy, with built-in functions only.

A long run of one character class is a candidate. A window slides over it, and the run is a secret
if the Shannon entropy of some window reaches the threshold of its class. With ``c`` the counts of
a window of ``n`` characters, that entropy is ``log2(n) - sum(c * log2(c)) / n``, so a step only
has to update the terms of the character that enters and of the one that leaves.
"""

import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    concat,
    element_at,
    get,
    instr,
    isnotnull,
    least,
    lit,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from riskframe.llm.corpus import Corpus


@dataclass(frozen=True)
class SecretPattern:
    """A known form of secret: ``group`` of ``regex``, which has to end where the match ends."""

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An alphabet in which keys are written, and the bits per character that give one away."""

    kind: str
    alphabet: str
    min_entropy: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# The thresholds suit windows of 20 characters, which hold 4.32 bits per character at most.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 3.0),
    CharacterClass("entropy_base32", string.ascii_uppercase + "234567", 3.5),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 3.8
    ),
)

# Candidates that look random but are harmless: numbers, UUIDs, words, identifiers and paths,
# placeholders, and alphabets.
ALLOW_LIST = (
    "^[0-9]+$",
    "^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    "^(?:[A-Z]?+[a-z]{2,}+|[0-9]*+[/_-]|[0-9]++$)++$",
    "^[A-Z_]+$",
    "(?i)example|placeholder|redacted|changeme",
    "(?i)abcdefgh|01234567",
)

_SPANS_TYPE = (
    "array<struct<start: int, place: int, end: int, kind: string, entropy: double>>"
)
_SUM_BLOCK_SIZE = 256


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = SECRET_PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    window: int = 20,
    text_column: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``: the ``kind``, ``start``, ``end`` and peak ``entropy`` of every finding.

    Offsets count code points, end exclusive. Matches of one kind are leftmost and do not overlap;
    different kinds may. Findings are ordered by start, then as ``patterns`` and ``classes`` list
    their kinds. The allow list suppresses only findings by entropy, and only they have one. A
    pattern's span is its ``group``, the secret itself, or with ``whole_matches`` all it matched.

    Null and empty texts have no findings, and texts of any length are scanned whole. Each row is
    scanned on its own, whatever its other columns hold, and a column ``secrets`` is replaced.
    """
    corpus = Corpus.of(docs, text_column)
    text = coalesce("text", lit(""))
    found = [
        _find_pattern_spans(text, pattern, place, whole_matches)
        for place, pattern in enumerate(patterns)
    ]
    for place, characters in enumerate(classes, len(patterns)):
        found.append(_find_entropy_spans(text, characters, place, window, allow_list))
    ordered = sort_array(concat(array().cast(_SPANS_TYPE), *found))
    public = ("kind", "start", "end", "entropy")
    secrets = transform(
        ordered, lambda span: struct(*(span[n].alias(n) for n in public))
    )
    return corpus.restore(corpus.rows, {"secrets": secrets})


def peak_entropy(candidate: Column, alphabet: str, window: int) -> Column:
    """The highest entropy of any ``window`` characters of a string over ``alphabet``."""
    terms = [count * math.log2(count) if count else 0.0 for count in range(window + 1)]
    rises = lit([more - less for less, more in zip(terms, terms[1:])])

    def slide(codes: Column, state: Column, at: Column) -> Column:
        enters = codes[at]
        leaves = get(codes, at - window)
        counts = state["counts"]

        def recounted(count: Column, code: Column) -> Column:
            return (
                count
                + (enters == code).cast("int")
                - leaves.eqNullSafe(code).cast("int")
            )

        gain = rises[recounted(counts[enters], enters) - 1]
        loss = when(at >= window, rises[counts[leaves] - 1]).otherwise(0.0)
        total = state["total"] + gain - loss
        lowest = least(state["lowest"], when(at >= window - 1, total))
        return _make_entropy_state(transform(counts, recounted), total, lowest)

    def scan(codes: Column) -> Column:
        return aggregate(
            sequence(lit(0), size(codes) - 1),
            _make_entropy_state(
                array_repeat(lit(0), len(alphabet)), lit(0.0), lit(None).cast("double")
            ),
            lambda state, at: slide(codes, state, at),
            lambda state: math.log2(window) - state["lowest"] / window,
        )

    letters = regexp_extract_all(candidate, lit("."), 0)
    return _let(
        transform(letters, lambda letter: instr(lit(alphabet), letter) - 1), scan
    )


def _make_entropy_state(counts: Column, total: Column, lowest: Column) -> Column:
    return struct(counts.alias("counts"), total.alias("total"), lowest.alias("lowest"))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``body`` and the lambdas within it use it."""
    return transform(array(value), body)[0]


def _running_sums(values: Column) -> Column:
    """The running sums of a non-empty array. Appending copies, so they are built in blocks."""

    def all_sums(terms: Column) -> Column:
        def with_block(sums: Column, first: Column) -> Column:
            places = sequence(first, least(first + _SUM_BLOCK_SIZE, size(terms)) - 1)
            block = aggregate(
                places,
                array(coalesce(try_element_at(sums, lit(-1)), lit(0))),
                lambda run, at: concat(run, array(element_at(run, -1) + terms[at])),
            )
            return concat(sums, F.slice(block, 2, _SUM_BLOCK_SIZE))

        firsts = sequence(lit(0), size(terms) - 1, lit(_SUM_BLOCK_SIZE))
        return aggregate(firsts, array().cast("array<int>"), with_block)

    return _let(values, all_sums)


def _find_match_spans(
    text: Column, regex: str, span_of: Callable[[Column, Column], Column]
) -> Column:
    """``span_of(match, end)`` for every match, without those for which it is null."""

    def located(matches: Column) -> Column:
        # A match ends after all gaps and matches so far. The last gap has no match and goes.
        steps = zip_with(
            split(text, regex), matches, lambda a, b: F.length(a) + F.length(b)
        )
        spans = zip_with(matches, _running_sums(F.filter(steps, isnotnull)), span_of)
        return when(size(matches) > 0, F.filter(spans, isnotnull)).otherwise(array())

    return _let(regexp_extract_all(text, lit(regex), 0), located).cast(_SPANS_TYPE)


def _make_span(
    kind: str, place: int, length: Column, end: Column, entropy: Column
) -> Column:
    return struct(end - length, lit(place), end, lit(kind), entropy)


def _find_pattern_spans(
    text: Column, pattern: SecretPattern, place: int, whole_matches: bool
) -> Column:
    def span_of(match: Column, end: Column) -> Column:
        secret = (
            regexp_extract(match, pattern.regex, pattern.group)
            if pattern.group
            else match
        )
        length = F.length(match if whole_matches else secret)
        span = _make_span(pattern.kind, place, length, end, lit(None).cast("double"))
        return when(F.length(secret) >= pattern.min_length, span)

    return _find_match_spans(text, pattern.regex, span_of)


def _find_entropy_spans(
    text: Column,
    characters: CharacterClass,
    place: int,
    window: int,
    allow_list: Sequence[str],
) -> Column:
    allowed = "|".join(f"(?:{regex})" for regex in allow_list) or "(?!)"

    def span_of(candidate: Column, end: Column) -> Column:
        def if_random(entropy: Column) -> Column:
            span = _make_span(characters.kind, place, F.length(candidate), end, entropy)
            return when(entropy >= characters.min_entropy, span)

        entropy = F.round(peak_entropy(candidate, characters.alphabet, window), 6)
        return when(~candidate.rlike(allowed), _let(entropy, if_random))

    return _find_match_spans(
        text, f"[{re.escape(characters.alphabet)}]{{{window},}}", span_of
    )
