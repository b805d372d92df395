"""Brute-force, in-memory reference implementations of the operators."""

import re
from collections import defaultdict

import numpy as np
import xxhash


def reference_passage_dedup(rows, window_size):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for offset in range(len(data) - window_size + 1):
            first_doc_ids.setdefault(data[offset : offset + window_size], doc_id)
    for doc_id, data in encoded_docs:
        duplicate_mask = np.zeros(len(data), bool)
        for offset in range(len(data) - window_size + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[offset : offset + window_size]] < doc_id
            ):
                duplicate_mask[offset : offset + window_size] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        retained_bytes = np.frombuffer(data, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, len(data), list(
            zip(boundaries[::2], boundaries[1::2])
        ), retained_bytes


def reference_line_dedup(rows, min_documents, keep_first):
    def normalize(line):
        return line.encode().strip().lower()

    occurrences = defaultdict(set)
    for doc_id, text in rows:
        for line_index, line in enumerate((text or "").split("\n")):
            if doc_id is not None and normalize(line):
                occurrences[normalize(line)].add((doc_id, line_index))
    duplicate_lines = {
        line: min(positions)
        for line, positions in occurrences.items()
        if len({doc_id for doc_id, _ in positions}) >= min_documents
    }
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for line_index, line in enumerate(lines)
            if doc_id is None
            or normalize(line) not in duplicate_lines
            or (keep_first and duplicate_lines[normalize(line)] == (doc_id, line_index))
        ]
        yield doc_id, text and "\n".join(retained_lines), len(lines) - len(
            retained_lines
        )


def reference_simhash(text, shingle_size=3):
    words = (text or "").encode().lower().split()
    shingles = [
        words[i : i + shingle_size]
        for i in range(max(1, len(words) - shingle_size + 1))
        if words
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_simhash_groups(rows, max_distance):
    fingerprints = [reference_simhash(text) for _, text in rows]
    group_ids = {}
    for doc_id, start in sorted(
        (row[0], i) for i, row in enumerate(rows) if row[0] is not None
    ):
        stack = [start]
        while stack:
            i = stack.pop()
            if i not in group_ids and rows[i][0] is not None:
                group_ids[i] = doc_id
                distances = (
                    (fingerprints[i] ^ other).bit_count() for other in fingerprints
                )
                stack += [
                    neighbor
                    for neighbor, distance in enumerate(distances)
                    if distance <= max_distance
                ]
    return [(row[0], fingerprints[i], group_ids.get(i)) for i, row in enumerate(rows)]


def extract_digits(value):
    return [int(char) for char in value if char in "0123456789"]


def is_card(value):
    reversed_digits = extract_digits(value)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 12 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_pii_spans(text):
    spans = [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])
