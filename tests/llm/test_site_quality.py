import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import queries, tables
from fleetgauge.llm.quality_model import QualityModel
from fleetgauge.llm.site_quality import (
    drop_low_quality,
    parse_host_and_path,
    estimate_prior_strength,
    score_documents,
)
from tests.llm.corpus import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    stored,
)
from tests.support import values


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    """Fit a model on the labels of even doc IDs, holding out odd IDs for evaluation."""
    labels_df = tables.labels(spark, sample_dir).filter("doc_id % 2 = 0")
    return QualityModel.fit(tables.documents(spark, sample_dir), labels_df)


def make_stub_classifier():
    """Return a stub classifier that parses each text as its numeric evidence score."""

    class StubClassifier:
        prior_log_odds = 0.0

        def evidence(self, texts):
            return [float(text) for text in texts]

    return StubClassifier()


def test_holdout_predictions_match_labels(spark, sample_dir, model):
    labels = {
        n: label
        for n, label in stored(sample_dir, "labels", "doc_id", "quality")
        if n % 2
    }
    scores_df = score_documents(
        tables.documents(spark, sample_dir), model, "source", "lang"
    )
    matches = [
        is_kept == labels[n]
        for n, is_kept in values(scores_df, "doc_id", "kept")
        if n in labels
    ]
    assert sum(matches) >= 0.97 * len(labels)


def test_report_scores_all_documents_and_retains_high_quality_ones(spark, sample_dir):
    kept_by_id = dict(
        values(queries.quality_scores(spark, sample_dir), "doc_id", "kept")
    )
    assert [(doc_id,) for doc_id in kept_by_id] == sorted(
        stored(sample_dir, "documents", "doc_id")
    )
    assert all(
        kept_by_id[n]
        for n, label in stored(sample_dir, "labels", "doc_id", "quality")
        if label
    )


def test_site_prior_shifts_ambiguous_scores_according_to_site_evidence(spark, split):
    texts_by_site = {
        ("news", "good"): ["9"] * 60,
        ("shop", "good"): ["-9"] * 20,
        ("news", "bad"): ["-9"] * 40,
        ("shop", "bad"): ["-9"] * 40,
        ("news", "sparse"): ["-9"],
        ("new", "good"): [],
        ("news", None): [],
    }
    rows = [
        (None, text, *site) for site, texts in texts_by_site.items() for text in texts
    ]
    rows += [(doc_id, "0", *site) for doc_id, site in enumerate(texts_by_site)]
    rows.append((7, "9", "shop", "bad"))
    scores_df = score_documents(
        documents(spark, rows), make_stub_classifier(), "source", "lang"
    )
    scores = [score for _, score in values(scores_df.dropna(), "doc_id", "score")]
    good, bad_path, bad, _, sparse, new_path, unknown, strong_evidence = scores
    assert bad < bad_path < sparse < unknown < 0.5 < new_path < good
    assert unknown == pytest.approx((61 + 6 * 0.5 + 1) / (len(rows) + 1), abs=1e-3)
    assert bad < 0.05 and good > 0.95 and strong_evidence > 0.9


def test_estimates_prior_strength_from_site_counts(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(1, 80, 4000)
    good_counts = rng.binomial(doc_counts, rng.beta(16, 4, len(doc_counts)))
    sites = [
        (int(n), int(k), int(doc_counts.sum()), int(good_counts.sum()))
        for n, k in zip(doc_counts, good_counts)
    ]
    sites_df = spark.createDataFrame(
        sites, ["docs", "good", "parent_docs", "parent_good"]
    )
    assert estimate_prior_strength(sites_df) == pytest.approx(20, rel=0.15)


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_scores_all_rows_and_drops_only_rejected_rows(spark, model, rows):
    # The synthetic all-caps text is designed to be rejected.
    docs_df = documents(
        spark,
        [*rows, (6, generate_text(1).upper().replace(" ", "!! ") * 3)] if rows else [],
    )
    scores = values(
        score_documents(docs_df, model, "source", "lang"), "doc_id", "kept", "score"
    )
    assert len(scores) == docs_df.count() and all(
        0 <= score <= 1 for _, _, score in scores
    )
    filtered_df = drop_low_quality(docs_df, model, "source", "lang")
    assert values(filtered_df, "doc_id") == [
        doc_id for doc_id, is_kept, _ in sort_rows(scores) if is_kept
    ]
    assert filtered_df.dtypes == docs_df.dtypes and values(filtered_df, "doc_id").count(
        6
    ) == (3 if rows else 0)


def test_drops_no_rows_without_valid_labels_for_both_classes(spark):
    docs_df = documents(spark, make_edge_case_rows())
    labels = [(4, 0), (5, 0), (5, 1), (None, 1), (6, None), (999, 1)]
    model = QualityModel.fit(
        docs_df, spark.createDataFrame(labels, "doc_id long, quality int")
    )
    assert drop_low_quality(docs_df, model, "source", "lang").count() == docs_df.count()


def test_parses_host_and_path_from_url(spark):
    urls = [
        "https://WWW.Example.org/en/1?x=/y/",
        "http://example.org/page",
        "no address",
    ]
    parsed_df = (
        spark.range(1)
        .select(F.explode(F.lit(urls)))
        .select(*parse_host_and_path(F.col("col")))
    )
    assert parsed_df.collect() == [
        ("example.org", "en"),
        ("example.org", ""),
        (None, None),
    ]
