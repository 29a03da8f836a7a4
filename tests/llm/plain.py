"""Naive reference implementations of the corpus operators, used to verify results."""

import re
from collections import Counter, defaultdict
from itertools import combinations

SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)


def lowercase_ascii(text):
    return (text or "").encode().lower().decode()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def pattern_spans(text):
    """Return (kind, start, end) for each match of a known secret pattern, sorted by start."""
    patterns = [
        ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in patterns
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_text_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    windows = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    counts = Counter(windows)
    repeated = {
        i + k
        for i, window in enumerate(windows)
        if counts[window] > 1
        for k in range(8)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
    }


def shingles(text, width=5):
    tokens = words(lowercase_ascii(text))
    count = max(len(tokens) - width + 1, 1) if tokens else 0
    return {tuple(tokens[i : i + width]) for i in range(count)}


def compute_jaccard_groups(rows, width=5, percent=80):
    """Return (doc_id, shingle count, minimum ID in component, degree) per (doc_id, text) row."""
    shingle_sets = [shingles(text, width) for _, text in rows]
    inverted_index = defaultdict(list)
    for row, shingle_set in enumerate(shingle_sets):
        for shingle in shingle_set:
            inverted_index[shingle].append(row)
    overlaps = Counter(
        pair
        for postings in inverted_index.values()
        for pair in combinations(postings, 2)
    )
    groups = [{row} for row in range(len(rows))]
    degrees = Counter()
    for (a, b), overlap in overlaps.items():
        if 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees.update((a, b))
            if groups[a] is not groups[b]:
                groups[a] |= groups[b]
                for row in list(groups[b]):
                    groups[row] = groups[a]

    def get_min_doc_id(group):
        return min(
            (rows[row][0] for row in group if rows[row][0] is not None), default=None
        )

    return [
        (doc_id, len(shingle_sets[row]), get_min_doc_id(groups[row]), degrees[row])
        for row, (doc_id, _) in enumerate(rows)
    ]


def best_fit_decreasing(sizes, capacity):
    """Pack items using best-fit decreasing and return the load of each bin."""
    loads = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [
            index for index, load in enumerate(loads) if load + size <= capacity
        ]
        if candidate_bins:
            loads[max(candidate_bins, key=loads.__getitem__)] += size
        else:
            loads.append(size)
    return loads
