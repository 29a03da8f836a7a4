"""Detect the licence of every file in a directory tree.

The full text is searched for notices. Each sentence or line containing a licence keyword is a
candidate passage on its own, with the segments after it, and as part of its block of nearby keyword
matches. The entire text of a licence file is also a candidate. Passages are scored against the
templates by cosine similarity of sparse TF-IDF vectors, computed as a join on terms. IDF weights
come from the licence templates alone, so a file's result never depends on the rest of the corpus.
A file with no licence of its own inherits from the nearest enclosing directory with a licence file.
A licence file that matches no template still applies to its directory, so a vendored proprietary
directory never inherits the licence of the enclosing project.

Licence files are also compared with the full texts of long licences. A full-text match takes
precedence over the file's title and notices, unless the first of those names a licence whose full
text is unavailable: the AGPL, for example, is nearly identical to the GPL.

A file's licence is the first one it declares. A directory uses its first recognised licence file,
ordered by path. Similarity ties are broken alphabetically by identifier. A null or blank text
declares nothing, and texts are never truncated. A file with a null path inherits nothing. Every
input row produces one output row, even with a null or duplicate id or path; other columns are
ignored. Empty input produces an empty result.
"""

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.columns import let, index_range, text_or_empty
from fleetgauge.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
    load_license_texts,
)
from fleetgauge.llm.staging import Store, broadcast_if_small, staging
from fleetgauge.plans.scratch import materialize

MIN_COSINE = 0.75
# Only passages containing one of these (case-insensitive) are scored. Every template needs one too.
LICENSE_KEYWORDS = (
    "copyright",
    "gnu",
    "licen",
    "permission",
    "public",
    "redistribut",
    "released",
    "reserved",
)

_LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[sc]e|copying|copyright)([-._][^/]*)?$"
# Distinguishes LICENSE.txt, which is always treated as licence terms, from code such as license.py.
_PLAIN_TEXT_FILE_PATTERN = r"(?i)(^|/)[^./]+(\.[0-9]+)*(\.(md|rst|txt))?$"
_TERM_PATTERN = r"[0-9]+(?:\.[0-9]+)?|[a-z]+"
_SEGMENT_END_PATTERN = r"\n\s*|(?<=[.!?])\x20+(?=[^0-9\x20])"
# Segments with a keyword that are at most this far apart belong to the same block.
_BLOCK_GAP = 5


def scan_licenses(
    files: DataFrame,
    id_column: str = "doc_id",
    path_column: str = "path",
    text_column: str = "text",
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    keywords: Sequence[str] = LICENSE_KEYWORDS,
    min_cosine: float = MIN_COSINE,
    license_texts: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``path``, ``license``, ``cosine``, ``origin`` and ``declared_in``.

    ``origin`` is ``own``, ``inherited``, ``none``, or ``unrecognised`` if the nearest licence file
    matches no template; the last two have a null licence. ``declared_in`` is the path of the file
    that states the terms. ``templates`` holds (licence identifier, template text) pairs.
    ``license_texts`` maps identifiers to full texts, and defaults to the bundled texts when the
    default templates are used.
    """
    if license_texts is None:
        license_texts = load_license_texts() if templates is TEMPLATES else {}
    path = files[path_column].cast("string")
    text = text_or_empty(files, text_column)
    is_license_file = F.coalesce(path.rlike(_LICENSE_FILE_PATTERN), F.lit(False))
    has_license_terms = (
        is_license_file & path.rlike(_PLAIN_TEXT_FILE_PATTERN) & text.rlike(r"\S")
    )
    with staging(files.sparkSession) as store:
        rows = store(
            files.select(
                F.monotonically_increasing_id().alias("row"),
                files[id_column].alias("doc_id"),
                path.alias("path"),
                _directory(path).alias("directory"),
                is_license_file.alias("is_license_file"),
                has_license_terms.alias("states_terms"),
                _extract_passages(text, is_license_file, keywords).alias("passages"),
                F.when(is_license_file, F.lower(text)).alias("body"),
            )
        )
        notices = rows.select("row", F.inline("passages"))
        full_texts = rows.dropna(subset="body").selectExpr(
            "row", "0 AS place", "body AS words"
        )
        notice_matches = _match_licenses(
            notices, _TemplateVectors(templates), min_cosine, store
        )
        full_text_matches = _match_licenses(
            full_texts, _TemplateVectors(list(license_texts.items())), min_cosine, store
        )
        declared = store(
            _resolve_licenses(notice_matches, full_text_matches, list(license_texts))
        )
        rows = rows.drop("passages", "body").join(
            broadcast_if_small(declared), "row", "left"
        )
        rows = rows.withColumn(
            "own", F.when(F.col("license").isNotNull(), _declaration_struct())
        )
        effective_license = F.coalesce("own", "inherited")
        origin = (
            F.when(F.isnotnull("own"), "own")
            .when(F.isnotnull("inherited.license"), "inherited")
            .when(F.isnotnull("inherited"), "unrecognised")
            .otherwise("none")
        )
        return materialize(
            rows.join(
                broadcast_if_small(_find_inherited_licenses(rows, store)),
                "directory",
                "left",
            ).select(
                "doc_id",
                "path",
                effective_license["license"].alias("license"),
                effective_license["cosine"].alias("cosine"),
                origin.alias("origin"),
                effective_license["declared_in"].alias("declared_in"),
            )
        )


class _TemplateVectors:
    """IDF term weights and an inverted index of the L2-normalised template vectors."""

    def __init__(self, templates: Sequence[tuple[str, str]]) -> None:
        term_counts = [
            (spdx, Counter(re.findall(_TERM_PATTERN, text.lower())))
            for spdx, text in templates
        ]
        license_term_pairs = {
            (spdx, term) for spdx, counts in term_counts for term in counts
        }
        doc_freqs = Counter(term for _, term in license_term_pairs)
        num_licenses = len({spdx for spdx, _ in license_term_pairs})
        self.rarest = math.log(1 + num_licenses)
        self.weights = {
            term: math.log(1 + num_licenses / count)
            for term, count in doc_freqs.items()
        }
        self.postings: dict[str, list[tuple]] = {term: [] for term in doc_freqs}
        for template_id, (spdx, counts) in enumerate(term_counts):
            vector = {t: (1 + math.log(n)) * self.weights[t] for t, n in counts.items()}
            norm = math.hypot(*vector.values())
            for term, value in vector.items():
                self.postings[term].append((template_id, spdx, value / norm))

    def table(self) -> pa.Table:
        """Return one row per ``term``, with its IDF ``weight`` and template ``postings``."""
        posting_type = pa.struct(
            {"template": pa.int32(), "license": pa.string(), "share": pa.float64()}
        )
        return pa.table(
            {
                "term": pa.array(self.weights, pa.string()),
                "weight": pa.array(self.weights.values(), pa.float64()),
                "postings": pa.array(self.postings.values(), pa.list_(posting_type)),
            }
        )


def _extract_passages(
    text: Column, include_full_text: Column, keywords: Sequence[str]
) -> Column:
    """Extract lower-cased candidate notices, each with its first segment's index (``place``)."""

    def has_keyword(lower_text: Column) -> Column:
        return F.exists(
            F.lit([keyword.lower() for keyword in keywords]),
            lambda keyword: lower_text.contains(keyword),
        )

    def build_passages(segments: Column, keyword_positions: Column) -> Column:
        def slice_passage(start: Column, count: Column | int) -> Column:
            passage_text = F.array_join(F.slice(segments, start + 1, count), " ")
            return F.struct(start.alias("place"), passage_text.alias("words"))

        def find_block_boundaries(step: int) -> Column:
            def is_boundary(pos: Column, index: Column) -> Column:
                return F.coalesce(
                    F.abs(F.get(keyword_positions, index + step) - pos) > _BLOCK_GAP,
                    F.lit(True),
                )

            return F.filter(keyword_positions, is_boundary)

        return F.concat(
            F.transform(keyword_positions, lambda pos: slice_passage(pos, 1)),
            F.transform(keyword_positions, lambda pos: slice_passage(pos, 2)),
            F.transform(keyword_positions, lambda pos: slice_passage(pos, 4)),
            F.zip_with(
                find_block_boundaries(-1),
                find_block_boundaries(1),
                lambda start, end: slice_passage(start, end - start + 1),
            ),
            F.when(
                include_full_text, F.array(slice_passage(F.lit(0), F.size(segments)))
            ).otherwise(F.array()),
        )

    def extract_from_segments(segments: Column) -> Column:
        keyword_positions = F.filter(
            index_range(F.size(segments)), lambda pos: has_keyword(segments[pos])
        )
        return F.array_distinct(
            let(
                keyword_positions, lambda positions: build_passages(segments, positions)
            )
        )

    return let(
        F.lower(text),
        lambda lower_text: F.when(
            has_keyword(lower_text),
            let(F.split(lower_text, _SEGMENT_END_PATTERN), extract_from_segments),
        ),
    )


def _match_licenses(
    passages: DataFrame, vectors: _TemplateVectors, min_cosine: float, store: Store
) -> DataFrame:
    """Return the ``license`` and ``cosine`` for each ``row`` with a passage matching a template.

    The same notice appears in many files, so each distinct passage is scored only once. The matches
    are materialised so that the join back to the files can split these skewed keys across tasks.
    """
    passages = passages.withColumn("passage", F.unhex(F.md5("words")))
    terms = (
        passages.select("passage", "words")
        .distinct()
        .repartition("passage")
        .select(
            "passage",
            F.explode(F.regexp_extract_all("words", F.lit(_TERM_PATTERN), 0)).alias(
                "term"
            ),
        )
        .groupBy("passage", "term")
        .count()
        .join(
            broadcast_if_small(passages.sparkSession.createDataFrame(vectors.table())),
            "term",
            "left",
        )
        .withColumn(
            "value", (1 + F.log("count")) * F.coalesce("weight", F.lit(vectors.rarest))
        )
    )
    norms = terms.groupBy("passage").agg(
        F.sqrt(F.sum(F.col("value") ** 2)).alias("norm")
    )
    matches = (
        terms.select("passage", "value", F.inline("postings"))
        .groupBy("passage", "template", "license")
        .agg(F.sum(F.col("value") * F.col("share")).alias("product"))
        .join(norms, "passage")
        .withColumn("cosine", F.round(F.col("product") / F.col("norm"), 6))
        .filter(F.col("cosine") >= min_cosine)
        .groupBy("passage")
        .agg(
            F.min(F.struct(-F.col("cosine"), "license", "cosine", "product")).alias(
                "match"
            )
        )
    )
    # One licence's text can be a prefix of another's, so prefer the longer match at a position.
    is_rights_reserved = F.col("match.license") == ALL_RIGHTS_RESERVED
    neg_dot_product = -F.round("match.product", 6)
    best_match = F.min(F.struct(is_rights_reserved, "place", neg_dot_product, "match"))[
        "match"
    ]
    return (
        passages.join(broadcast_if_small(store(matches)), "passage")
        .groupBy("row")
        .agg(
            best_match["license"].alias("license"), best_match["cosine"].alias("cosine")
        )
    )


def _resolve_licenses(
    notice_matches: DataFrame,
    full_text_matches: DataFrame,
    full_text_ids: Sequence[str],
) -> DataFrame:
    """Prefer each row's full-text match, unless its notice names a licence with no full text."""
    notice_rank = F.when(
        F.col("license").isin(ALL_RIGHTS_RESERVED, *full_text_ids), 2
    ).otherwise(0)
    best_match = F.min_by(F.struct("license", "cosine"), "rank")
    return (
        notice_matches.withColumn("rank", notice_rank)
        .unionByName(full_text_matches.withColumn("rank", F.lit(1)))
        .groupBy("row")
        .agg(
            best_match["license"].alias("license"), best_match["cosine"].alias("cosine")
        )
    )


def _directory(path: Column) -> Column:
    """Return the parent directory with a trailing slash, or an empty string for the root."""
    normalized_path = F.regexp_replace(F.concat(F.lit("/"), path), r"/(?:\.?/)+", "/")
    filename_length = F.length(F.substring_index(path, "/", -1))
    return normalized_path.substr(
        F.lit(2), F.length(normalized_path) - filename_length - 1
    )


def _declaration_struct() -> Column:
    return F.struct("license", "cosine", F.col("path").alias("declared_in"))


def _find_inherited_licenses(rows: DataFrame, store: Store) -> DataFrame:
    """Resolve ``inherited`` for each ``directory`` from the nearest licence file in or above it."""
    sort_key = F.struct(F.isnull("own"), "path", _declaration_struct().alias("terms"))
    directory_licenses = store(
        rows.filter("states_terms OR (is_license_file AND own IS NOT NULL)")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(F.min(sort_key)["terms"].alias("offered"))
    )
    directory = F.col("directory")
    ancestors = F.transform(
        index_range(F.size(F.split(directory, "/"))),
        lambda depth: F.when(depth == 0, "").otherwise(
            F.concat(
                F.call_function("substring_index", directory, F.lit("/"), depth),
                F.lit("/"),
            )
        ),
    )
    return store(
        rows.select("directory")
        .distinct()
        .withColumn("ancestor", F.explode(ancestors))
        .join(broadcast_if_small(directory_licenses), "ancestor")
        .groupBy("directory")
        .agg(F.max_by("offered", F.length("ancestor")).alias("inherited"))
    )
