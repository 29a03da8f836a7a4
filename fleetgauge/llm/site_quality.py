"""Score document quality by combining classifier evidence with a site-level prior.

The model is a hierarchy of beta priors on the proportion of good documents: corpus, then host, then
path within the host. Proportions are aggregated from the classifier's scores for all documents. The
prior strength at each level is estimated from the variance of its proportions, so a small site is
shrunk towards its parent while a large site is dominated by its own data. A document's prior is the
leave-one-out posterior of its path, which is updated with the classifier's evidence by Bayes' rule.

Null text is treated as empty, and texts are never truncated. A null host or path is grouped with
the empty string. Every input row is scored, even with a null or duplicate id, and duplicate rows
each count. A score equal to the threshold is kept. Empty input produces an empty result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.columns import row_key, text_or_empty
from fleetgauge.llm.quality_model import QualityModel
from fleetgauge.llm.staging import Store, broadcast_if_small, staging, exclude_keys
from fleetgauge.llm.tasks import map_texts
from fleetgauge.plans.scratch import materialize

THRESHOLD = 0.5

# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 10_000.0
# Clamp site priors away from 0 and 1 so that strong evidence can always outweigh them.
_MIN_PROPORTION = 0.01


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's lowercase host, without ``www.``, and its top-level directory."""
    host = F.lower(F.try_parse_url(url, F.lit("HOST")))
    path = F.try_parse_url(url, F.lit("PATH"))
    return F.regexp_replace(host, r"^www\.", ""), F.regexp_extract(
        path, "^/([^/]*)/", 1
    )


def score_documents(
    docs: DataFrame,
    model: QualityModel,
    host_column: str,
    path_column: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return ``doc_id``, ``score`` (the probability that the document is good) and ``kept``.

    The result also includes the classifier's ``text_score``, ``host_prior`` and ``path_prior``.
    Other input columns are ignored.
    """
    content_cols = [
        text_or_empty(docs, name) for name in (text_column, host_column, path_column)
    ]
    with staging(docs.sparkSession) as store:
        scored_df = _compute_scores(docs, docs[id_column], *content_cols, model, store)
        return materialize(
            scored_df.select(
                F.col("key.id").alias("doc_id"),
                "score",
                (F.col("score") >= threshold).alias("kept"),
                "text_score",
                "host_prior",
                "path_prior",
            )
        )


def drop_low_quality(
    docs: DataFrame,
    model: QualityModel,
    host_column: str,
    path_column: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Return the rows that ``score_documents`` marks as kept, preserving all columns."""
    content_cols = [
        text_or_empty(docs, name) for name in (text_column, host_column, path_column)
    ]
    with staging(docs.sparkSession) as store:
        scored_df = _compute_scores(docs, docs[id_column], *content_cols, model, store)
        rejected_df = materialize(
            scored_df.filter(F.col("score") < threshold).select("key").distinct()
        )
    return exclude_keys(docs, row_key(docs[id_column], *content_cols), rejected_df)


def estimate_prior_strength(groups_df: DataFrame) -> float:
    """Estimate the parent prior's strength, as a document pseudo-count, by the method of moments.

    Each row has a group's ``docs`` and ``good`` counts and its parent's ``parent_docs`` and
    ``parent_good``. Variance in group proportions beyond sampling noise is attributed to the prior.
    """
    parent_mean = F.try_divide("parent_good", "parent_docs")
    sampling_var = (
        parent_mean * (1 - parent_mean) * (1 - F.col("docs") / F.col("parent_docs"))
    )
    observed_var = (F.col("good") - F.col("docs") * parent_mean) ** 2 / F.col("docs")
    totals_df = groups_df.agg(
        F.sum(observed_var - sampling_var), F.sum(sampling_var * (F.col("docs") - 1))
    )
    excess_var, scale = totals_df.first()
    if not scale or excess_var * _STRONGEST_PRIOR <= scale:
        return _STRONGEST_PRIOR
    return max(scale / excess_var - 1, _WEAKEST_PRIOR)


def _compute_scores(
    docs: DataFrame,
    doc_id: Column,
    text: Column,
    host: Column,
    path: Column,
    model: QualityModel,
    store: Store,
) -> DataFrame:
    key = row_key(doc_id, text, host, path).alias("key")
    passthrough_cols = [key, host.alias("host"), path.alias("path")]
    scored_df = map_texts(
        docs,
        passthrough_cols,
        text,
        lambda texts: zip(model.evidence(texts)),
        "evidence double",
    )
    text_score = _sigmoid(F.col("evidence") + float(model.prior_log_odds))
    scored_df = store(scored_df.withColumn("text_score", text_score))

    paths_df = scored_df.groupBy("host", "path").agg(F.count("*"), F.sum("text_score"))
    paths_df = store(paths_df.toDF("host", "path", "docs", "good"))
    hosts_df = store(
        paths_df.groupBy("host").sum("docs", "good").toDF("host", "docs", "good")
    )
    sites_df = store(
        paths_df.join(
            broadcast_if_small(hosts_df.toDF("host", "parent_docs", "parent_good")),
            "host",
        )
    )
    total_docs, total_good = (
        value or 0 for value in hosts_df.groupBy().sum("docs", "good").first()
    )
    corpus_totals = {"parent_docs": F.lit(total_docs), "parent_good": F.lit(total_good)}
    host_strength = estimate_prior_strength(hosts_df.withColumns(corpus_totals))
    path_strength = estimate_prior_strength(sites_df)

    # Shrink the corpus mean towards that of the labelled data. This only matters for a tiny corpus.
    labelled_mean = _sigmoid(F.lit(float(model.prior_log_odds)))
    corpus_prior = _posterior_mean(
        F.lit(total_docs), F.lit(total_good), labelled_mean, _WEAKEST_PRIOR
    )
    host_prior = _posterior_mean(
        F.col("parent_docs"), F.col("parent_good"), corpus_prior, host_strength
    )
    path_prior = _posterior_mean(
        F.col("docs"), F.col("good"), F.col("host_prior"), path_strength
    )
    prior_log_odds = F.log(F.col("path_prior") / (1 - F.col("path_prior")))
    return (
        scored_df.join(broadcast_if_small(sites_df), ["host", "path"])
        .withColumn("host_prior", host_prior)
        .withColumn("path_prior", path_prior)
        .withColumn("score", _sigmoid(prior_log_odds + F.col("evidence")))
    )


def _posterior_mean(
    num_docs: Column, num_good: Column, prior_mean: Column, strength: float
) -> Column:
    """Compute the leave-one-out posterior mean of a group's proportion of good documents."""
    mean = (num_good - F.col("text_score") + strength * prior_mean) / (
        num_docs - 1 + strength
    )
    return F.least(F.greatest(mean, F.lit(_MIN_PROPORTION)), F.lit(1 - _MIN_PROPORTION))


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
