"""Brute-force reference implementations of the corpus operators, written for clarity over speed."""

import re
from collections import defaultdict

import xxhash


def lower_ascii(text):
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def id_sort_key(doc_id):
    return -(2**63) if doc_id is None else doc_id


def text_sort_key(text):
    """Return Spark's ``xxhash64`` of ``text``, the tiebreaker for rows with the same ID."""
    digest = 42 if text is None else xxhash.xxh64_intdigest(text.encode(), 42)
    return digest - 2**64 * (digest >= 2**63)


def repeated_passages(rows, ngram_size):
    """Yield each row's ID, deduplicated text, and total, repeated and removed word counts."""
    tokens = {row: re.findall(r"([^ \t-\r]+)([ \t-\r]*)", row[1] or "") for row in rows}

    def iter_ngrams(row):
        for i in range(len(tokens[row]) - ngram_size + 1):
            ngram = " ".join(word for word, _ in tokens[row][i : i + ngram_size])
            yield ngram, (id_sort_key(row[0]), text_sort_key(row[1]), i)

    occurrences = defaultdict(set)
    for row in tokens:
        for ngram, position in iter_ngrams(row):
            occurrences[ngram].add(position)
    first_occurrences = {
        ngram: min(positions) for ngram, positions in occurrences.items()
    }
    for row in rows:
        repeated_indices, removed_indices = set(), set()
        for ngram, position in iter_ngrams(row):
            span = range(position[2], position[2] + ngram_size)
            repeated_indices.update(span if len(occurrences[ngram]) > 1 else ())
            removed_indices.update(span if position > first_occurrences[ngram] else ())
        retained_text = "".join(
            word + sep
            for i, (word, sep) in enumerate(tokens[row])
            if i not in removed_indices
        )
        text = row[1] and re.match(r"[ \t-\r]*", row[1])[0] + retained_text
        yield row[0], text, len(tokens[row]), len(repeated_indices), len(
            removed_indices
        )


def contamination(rows, benchmark_items, ngram_size=13):
    """Yield each row's ID, total and matched word counts, sorted item IDs, and contamination flag."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))

    inverted_index = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize(text)
        for i in range(max(len(words) - ngram_size + 1, bool(words))):
            inverted_index[tuple(words[i : i + ngram_size])].add(item_id)
    sizes = {len(ngram) for ngram in inverted_index}
    for doc_id, text in rows:
        words = tokenize(text)
        matched_indices = set()
        matched_item_ids = set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if item_ids := inverted_index.get(tuple(words[i : i + size])):
                    matched_indices.update(range(i, i + size))
                    matched_item_ids |= item_ids - {None}
        is_contaminated = bool(matched_indices) and 20 * len(matched_indices) >= len(
            words
        )
        yield doc_id, len(words), len(matched_indices), sorted(
            map(str, matched_item_ids)
        ), is_contaminated


def simhash(text):
    words = re.findall(r"[^ \t-\r]+", lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    bits = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * column.count("1") > len(bits)] for column in zip(*bits)),
        2,
    )


def components(nodes, has_edge):
    """Map each node to its connected component, represented as a frozenset of nodes."""
    component_by_node = {}
    for start in nodes:
        if start not in component_by_node:
            component, frontier = {start}, [start]
            while frontier:
                node = frontier.pop()
                neighbours = [
                    other
                    for other in nodes
                    if other not in component and has_edge(node, other)
                ]
                component.update(neighbours)
                frontier += neighbours
            component_by_node |= dict.fromkeys(component, frozenset(component))
    return component_by_node


def simhash_groups(rows):
    """Return each row's ID, unsigned fingerprint, and the minimum ID in its near-duplicate group."""
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    groups = components(
        {value for _, value in fingerprints}, lambda a, b: (a ^ b).bit_count() <= 2
    )
    ids_by_group = defaultdict(list)
    for doc_id, value in fingerprints:
        ids_by_group[groups[value]] += [] if doc_id is None else [doc_id]
    return [
        (doc_id, value, min(ids_by_group[groups[value]], default=None))
        for doc_id, value in fingerprints
    ]


def repeated_lines(rows, select_owner=max):
    """Yield each row's ID, deduplicated text, and total and dropped line counts."""

    def normalise(line):
        return lower_ascii(line.strip(" \t\n\v\f\r"))

    ids_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            ids_by_line[normalise(line)].add(id_sort_key(doc_id))
    owner_by_line = {
        k: select_owner(ids)
        for k, ids in ids_by_line.items()
        if len(k) >= 20 and len(ids) >= 3
    }
    for doc_id, text in rows:
        lines, doc_key = (text or "").split("\n"), id_sort_key(doc_id)
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalise(line), doc_key) == doc_key
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines), len(lines) - len(
            retained_lines
        )
