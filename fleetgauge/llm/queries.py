"""Corpus queries that run each operator with production settings on a given data directory.

Each query reads its full input table (see ``tables``) and reports on every row. Large outputs such
as token ids are hashed so that runs can be compared cheaply; the operators return the full values.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm import pieces, quality_rules, tables
from fleetgauge.llm.exact_dedup import find_exact_duplicates
from fleetgauge.llm.jaccard_join import find_near_duplicate_groups
from fleetgauge.llm.main_text import extract_main_text
from fleetgauge.llm.packing import pack
from fleetgauge.llm.quality_model import QualityModel
from fleetgauge.llm.secret_scan import PATTERN_KINDS, find_secrets
from fleetgauge.llm.sharding import assign_shards
from fleetgauge.llm.site_quality import score_documents

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
SHARDS = 8
# Documents have no URL, so use the source as the host and the language as the path.
HOST_COLUMN, PATH_COLUMN = "source", "lang"


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials in each document so that they can be kept out of training data.

    ``spans`` lists all findings as ``kind:start:end``. Pattern matches are counted by kind, and
    ``base_sha256`` is the hash of their part of the list. ``n_random`` counts the remaining spans.
    """
    spans = F.col("spans")

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(selected: Column) -> Column:
        parts = F.transform(
            selected, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    pattern_spans = filter_by_kind(*PATTERN_KINDS)
    return find_secrets(tables.documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ],
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
        (F.size(spans) - F.size(pattern_spans)).cast("bigint").alias("n_random"),
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its ids and decoded text."""
    model_path = tables.resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return pieces.encode_and_decode(
        tables.documents(spark, data_dir), model_path
    ).selectExpr(
        "doc_id",
        f"octet_length(ids) div {pieces.ID_TYPE.itemsize} AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each document's exact-duplicate group and the copy to keep (largest id)."""
    duplicates_df = find_exact_duplicates(tables.documents(spark, data_dir))
    return duplicates_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop(
        "digest"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linked at 80% Jaccard similarity of five-word shingles."""
    return find_near_duplicate_groups(tables.documents(spark, data_dir))


def balanced_shards(
    spark: SparkSession, data_dir: str, shards: int = SHARDS
) -> DataFrame:
    """Assign each document a shard and slot, co-locating duplicates and balancing bytes per shard.

    ``law`` records that shards are balanced by bytes. Changing the shard count requires a new
    plan, so ``grown_shard``, the shard that a row would move to, is always null.
    """
    return assign_shards(tables.documents(spark, data_dir), shards).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack related documents into 2,048-token training sequences and return each chunk's position."""
    tokenizer_path = tables.resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    packed_df = pack(
        tables.documents(spark, data_dir),
        tokenizer_path,
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "score",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality from its text and a prior for its source and language."""
    docs = tables.documents(spark, data_dir)
    model = QualityModel.fit(docs, tables.labels(spark, data_dir))
    return score_documents(docs, model, HOST_COLUMN, PATH_COLUMN)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main content as plain text, without menus, ads or comments."""
    articles_df = extract_main_text(tables.pages(spark, data_dir))
    return articles_df.withColumn("n_chars", F.length("text").cast("bigint"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main quality metrics, failed rules and ``kept`` flag.

    ``base_failed`` flags documents that fail the minimal policy, a subset of the standard policy.
    """
    metrics_df = quality_rules.ledger(tables.documents(spark, data_dir))
    return quality_rules.apply_policy(metrics_df, quality_rules.STANDARD).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~quality_rules.MINIMAL.keeps).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )
