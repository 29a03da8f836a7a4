"""Small test corpora. All texts here are synthetic, including the malformed ones."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Extra input columns whose names collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = "digest evidence failure_bits ids kept key node place row score shard size spans".split()

_SYLLABLES = "ba ce di fo gu la me ni po ru sa te vi wo zu é ñ ß".split()


def generate_text(seed, words=60):
    """Generate sentences of synthetic words; different seeds share almost no phrases."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    ]
    separators = rng.choices([" "] * 8 + [", ", ". ", ".\n"], k=words)
    return (
        "".join(word + sep for word, sep in zip(tokens, separators)).rstrip(" ,.\n")
        + "."
    )


def perturb_text(text, seed, edits):
    """Return the text with randomly chosen words replaced or dropped."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = rng.choice(["", "other", f"new{seed}"])
    return " ".join(words)


def make_edge_case_rows():
    """Return (doc_id, text) rows covering nulls, empty and very long texts, ties and duplicates."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Word"),
        (5, "wORD"),
        (6, generate_text(6)),
        (6, generate_text(6)),
        (6, generate_text(60)),
        (None, generate_text(6)),
        (None, generate_text(7)),
        (None, None),
        (-8, "\U0001f9ea\x00\N{BYTE ORDER MARK} \N{NO-BREAK SPACE}É é\r\n" * 3),
        (9, generate_text(9, 60_000)),
        (10, "x" * 100_000),
    ]


def table(rows):
    """Build an Arrow documents table from (doc_id, text) tuples with optional lang and source."""
    records = [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in rows]
    with_lengths = [
        row | {"n_chars": None if row["text"] is None else len(row["text"])}
        for row in records
    ]
    return pa.Table.from_pylist(with_lengths, DOCUMENTS_SCHEMA)


def documents(spark, rows):
    """Return ``table(rows)`` as a three-partition DataFrame with ``CONFLICTING_COLUMNS`` added."""
    extra_columns = [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMNS]
    return (
        spark.createDataFrame(table(rows))
        .repartition(3)
        .selectExpr("*", *extra_columns)
    )


def stored(data_dir, name, *columns):
    """Read the given columns of a sample Parquet table as a list of tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def sort_rows(rows):
    """Sort tuples in the same order as ``values``, with nulls first."""
    return sorted(
        rows, key=lambda row: [() if value is None else (value,) for value in row]
    )
