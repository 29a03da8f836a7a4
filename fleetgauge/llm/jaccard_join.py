"""Exact Jaccard similarity self-join on word shingles, using parity sketches (see ``parity``).

1. Deduplicate documents with identical shingle sets, so each distinct set is processed once.
2. Count block signatures per size band across the corpus. A set with more unique signatures than
   its maximum allowed distance to a match cannot have one. This prunes most sets.
3. Cluster the remaining sets around the most representative set with which they share many
   signatures. If a signature still spans clusters, its sets are also replicated to the largest one
   (the host), so a loosely connected group split over many clusters is compared in one place. Each
   set may skip its most frequent such signatures, so boilerplate does not co-locate unrelated sets.
4. Verify each cluster together with its replicated sets, in tiles of bounded size. Tiles emit link
   counts and a spanning forest, never pairs. Sets very close to the centre of a large cluster (its
   core) are all linked by the triangle inequality, and are not compared with each other.

Cluster assignment affects only the cost; every link is found and counted exactly once. For a group
whose similarities are near the threshold, the cost is quadratic in its size and is distributed
evenly across all tasks. Shingles are compared by their 64-bit hashes.

Texts are tokenised on ASCII whitespace, with A-Z lower-cased. A text with fewer words than the
shingle width yields one shingle. A null, empty or blank text yields none and matches nothing. Texts
are never truncated, and the similarity threshold is inclusive. Every input row counts as a
document, even with a null or duplicate id. Empty input produces an empty result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.columns import row_key, text_or_empty
from fleetgauge.llm.components import connected_components
from fleetgauge.llm.parity import Sets, JaccardThreshold, shingle_sets
from fleetgauge.llm.staging import Store, broadcast_if_small, staging, exclude_keys
from fleetgauge.llm.tasks import map_texts
from fleetgauge.plans.scratch import materialize
from fleetgauge.plans.skew import get_shuffle_task_count

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
CHUNK_SHINGLES = 2**18

# Fixed weight added to each set's shingle count, which bounds the number of pairs per tile.
_SET_OVERHEAD = 2048
# A set votes for a cluster with up to this many signatures, and is assigned if a fifth agree.
_VOTES, _VOTES_PER_AGREEMENT = 32, 5
_CANDIDATE_COLUMNS = ("node", "copies", "elsewhere", "shingles")


def find_near_duplicate_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and is null only if all
    its ids are null. ``n_links`` counts directly linked rows. Other input columns are ignored.
    """
    with staging(docs.sparkSession) as store:
        join = _JaccardJoin(store, shingle_words, percent, chunk_shingles)
        rows = join.run(docs, docs[id_column], text_or_empty(docs, text_column))
        id_cols = F.col("key.id").alias("doc_id"), F.col("leader.id").alias(
            "component_id"
        )
        return materialize(rows.select(id_cols[0], "n_shingles", id_cols[1], "n_links"))


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    percent: int = SIMILARITY_PERCENT,
) -> DataFrame:
    """Keep the row with the smallest id in each connected component, preserving all columns."""
    text = text_or_empty(docs, text_column)
    with staging(docs.sparkSession) as store:
        rows = _JaccardJoin(store, shingle_words, percent, CHUNK_SHINGLES).run(
            docs, docs[id_column], text
        )
        linked = rows.filter("n_links > 0").groupBy(
            "key", F.expr("key = leader").alias("leads")
        )
        duplicate_keys = materialize(linked.count().filter("NOT leads OR count > 1"))
    key = row_key(docs[id_column], text)
    deduplicated = exclude_keys(docs, key, duplicate_keys)
    duplicate_leader_keys = duplicate_keys.filter("leads").select("key")
    if duplicate_leader_keys.isEmpty():
        return deduplicated
    keyed_docs = docs.select(key.alias("key"), F.struct("*").alias("row"))
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    ranked = keyed_docs.join(
        broadcast_if_small(duplicate_leader_keys), "key"
    ).withColumn("place", row_number)
    return deduplicated.union(ranked.filter("place = 1").select("row.*"))


class _JaccardJoin:
    """The stages of one similarity join. Each ``node`` represents a distinct shingle set."""

    def __init__(
        self, store: Store, width: int, percent: int, chunk_shingles: int
    ) -> None:
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and the similarity is 1 to 100 percent"
            )
        self._store = store
        self._width = width
        self._threshold = JaccardThreshold(percent)
        self._chunk_shingles = chunk_shingles

    def run(self, docs: DataFrame, identifier: Column, text: Column) -> DataFrame:
        """Return each row's ``key``, ``n_shingles``, ``n_links`` and component ``leader`` key."""
        texts = docs.select(row_key(identifier, text).alias("key"), text.alias("text"))
        rows = self._sketched(texts)
        duplicate_sets = self._store(
            rows.filter("n_shingles > 0")
            .groupBy("digest")
            .agg(F.min("row").alias("node"), F.count("*").alias("copies"))
            .filter("copies > 1")
        )
        rows = rows.join(
            broadcast_if_small(duplicate_sets), "digest", "left"
        ).withColumns(
            {
                "node": F.coalesce("node", "row"),
                "copies": F.coalesce("copies", F.lit(1)),
            }
        )
        nodes = rows.filter("node = row")
        assignments = self._visits(self._candidates(nodes))
        return self._spread(
            rows, self._verified(self._with_sets(assignments, nodes, texts))
        )

    def _sketched(self, texts: DataFrame) -> DataFrame:
        sketch_schema = "n_shingles bigint, digest binary, reaches array<int>, sketches array<array<bigint>>"
        sketch_fn = partial(
            _compute_sketches, width=self._width, threshold=self._threshold
        )
        rows = map_texts(texts, [F.col("key")], F.col("text"), sketch_fn, sketch_schema)
        return self._store(rows.withColumn("row", F.monotonically_increasing_id()))

    def _candidates(self, nodes: DataFrame) -> DataFrame:
        """Return each node's sketches, pruning bands with too many unique signatures to match."""
        sketches = nodes.select(
            "node", F.posexplode("sketches").alias("band", "signatures")
        )
        unique_counts = (
            sketches.select("node", "band", F.explode("signatures").alias("signature"))
            .groupBy("signature")
            .agg(
                F.count("*").alias("n"),
                F.min("node").alias("node"),
                F.min("band").alias("band"),
            )
            .filter("n = 1")
            .groupBy("node", "band")
            .agg(F.count("*").alias("lone"))
        )
        max_distances = nodes.select(
            "node", F.posexplode("reaches").alias("band", "reach")
        )
        band_stats = max_distances.join(unique_counts, ["node", "band"], "left").fillna(
            {"lone": 0}
        )
        candidate_bands = broadcast_if_small(
            self._store(band_stats.filter("lone <= reach"))
        )
        return self._store(sketches.join(candidate_bands, ["node", "band"]))

    def _families(self, candidates: DataFrame) -> DataFrame:
        """Assign each node a cluster (``family``) by a plurality vote of its largest blocks."""
        voting_signatures = candidates.selectExpr(
            "node",
            "struct(lone / (reach + 1) AS oddness, node) AS standing",
            f"least(reach + 1, {_VOTES}) AS cast",
            f"explode(slice(signatures, 1, least(reach + 1, {_VOTES}))) AS signature",
        )
        centres = self._store(
            voting_signatures.groupBy("signature")
            .agg(F.min("standing")["node"].alias("centre"), F.count("*").alias("n"))
            .filter("n > 1")
            .drop("n")
        )
        votes = (
            voting_signatures.join(broadcast_if_small(centres), "signature", "left")
            .groupBy("node", "centre")
            .agg(F.count("centre").alias("votes"), F.max("cast").alias("cast"))
        )
        cluster_id = F.expr(f"if(votes * {_VOTES_PER_AGREEMENT} >= cast, centre, node)")
        return self._store(
            votes.groupBy("node").agg(F.max_by(cluster_id, "votes").alias("family"))
        )

    def _visits(self, candidates: DataFrame) -> DataFrame:
        """Return each node's cluster (``family``) and the ``hosts`` that cover all its matches."""
        clusters = self._families(candidates)
        cluster_sizes = self._store(
            clusters.groupBy("family").agg(F.count("*").alias("members"))
        )
        clustered = candidates.join(broadcast_if_small(clusters), "node").join(
            broadcast_if_small(cluster_sizes), "family"
        )
        node_signatures = clustered.selectExpr(
            "node",
            "band",
            "family",
            "members",
            "size(signatures) - reach - 1 AS spare",
            "explode(signatures) AS signature",
        )
        cross_cluster_signatures = self._store(
            node_signatures.groupBy("signature")
            .agg(
                F.count("*").alias("n"),
                F.max(F.struct("members", "family"))["family"].alias("host"),
                (F.min("family") != F.max("family")).alias("joins"),
            )
            .filter("joins")
            .drop("joins")
        )
        replica_hosts = (
            node_signatures.join(
                broadcast_if_small(cross_cluster_signatures), "signature"
            )
            .groupBy("node", "band", "spare")
            .agg(F.sort_array(F.collect_list(F.struct("n", "host"))).alias("shared"))
            .filter("size(shared) > spare")
            .selectExpr(
                "node", "explode(slice(shared.host, 1, size(shared) - spare)) AS host"
            )
        )
        primary_hosts = clusters.selectExpr("node", "family AS host", "family")
        return self._store(
            primary_hosts.unionByName(replica_hosts, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.max("family").alias("family"), F.collect_set("host").alias("hosts"))
        )

    def _with_sets(
        self, assignments: DataFrame, nodes: DataFrame, texts: DataFrame
    ) -> DataFrame:
        """Compute ``shingles`` for the nodes that remain after pruning."""
        candidate_keys = self._store(
            assignments.join(nodes.select("node", "key", "copies"), "node")
        )
        # Duplicate input rows match the same key, so keep only one text per node.
        node_texts = texts.join(broadcast_if_small(candidate_keys), "key").drop("key")
        row_number = F.row_number().over(Window.partitionBy("node").orderBy("node"))
        node_texts = node_texts.withColumn("place", row_number).filter("place = 1")
        passthrough_cols = [
            F.col(name) for name in ("node", "family", "hosts", "copies")
        ]
        shingle_schema = "weight bigint, shingles array<bigint>"
        shingle_fn = partial(_weighted_shingle_sets, width=self._width)
        return self._store(
            map_texts(
                node_texts, passthrough_cols, F.col("text"), shingle_fn, shingle_schema
            )
        )

    def _cores(self, candidates: DataFrame) -> DataFrame:
        """Return the nodes of large clusters within half their maximum distance of the centre."""
        weights = candidates.groupBy("family").agg(F.sum("weight").alias("weight"))
        large_clusters = self._store(
            weights.filter(F.col("weight") > self._chunk_shingles).select("family")
        )
        node_sets = candidates.selectExpr("node AS family", "shingles AS centre")
        centres = self._store(
            node_sets.join(broadcast_if_small(large_clusters), "family")
        )
        distance = "size(shingles) + size(centre) - 2L * size(array_intersect(shingles, centre))"
        percent = self._threshold.percent
        is_close = (
            f"({distance}) * {100 + percent} <= size(shingles) * {100 - percent}L"
        )
        core_nodes = candidates.join(broadcast_if_small(centres), "family").filter(
            is_close
        )
        return self._store(core_nodes.select("node", "family", "copies"))

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Return partial counts of ``links`` to other nodes' rows, with a reachable ``root``."""
        cores = self._cores(candidates)
        core_totals = self._store(
            cores.groupBy("family").agg(
                F.sum("copies").alias("all"), F.min("node").alias("root")
            )
        )
        core_links = cores.join(broadcast_if_small(core_totals), "family").selectExpr(
            "node", "all - copies AS links", "root"
        )
        core_flags = broadcast_if_small(cores.selectExpr("node", "true AS in_core"))
        tiles = self._tiles(
            candidates.join(core_flags, "node", "left").fillna({"in_core": False})
        )
        compare_fn = partial(_compare_tile, self._threshold)
        tile_links = tiles.groupBy("task", "host", "low", "high").applyInArrow(
            lambda tile: compare_fn(tile), "node bigint, links bigint, root bigint"
        )
        return self._store(tile_links.unionByName(core_links).filter("links > 0"))

    def _tiles(self, candidates: DataFrame) -> DataFrame:
        """Partition each host's candidates into chunks, and build one tile per pair of chunks.

        The host's core chunks have negative ids and are paired only with non-core chunks. Two nodes
        that share an ``elsewhere`` entry are counted by an earlier host, or as part of a core.
        """
        host_nodes = candidates.withColumn("host", F.explode("hosts")).withColumns(
            {
                "inner": F.expr("in_core AND host = family"),
                "elsewhere": F.expr(
                    "filter(hosts, other -> other < host) || if(in_core, array(~family), array())"
                ),
            }
        )

        def count_chunks(condition: str) -> Column:
            required_chunks = (
                f"ceil(sum(if({condition}, weight, 0)) / {self._chunk_shingles})"
            )
            return F.expr(f"int(least({required_chunks}, count_if({condition})))")

        chunk_counts = self._store(
            host_nodes.groupBy("host")
            .agg(
                count_chunks("inner").alias("inners"),
                count_chunks("NOT inner").alias("outers"),
                F.count("*"),
            )
            .filter("`count(1)` > 1 AND outers > 0")
            .select("host", "inners", "outers")
        )
        chunk_id = "if(inner, ~pmod(hash(node), inners), pmod(hash(node), outers))"
        # Assign each host's tiles to tasks round-robin, so that large hosts do not cause skew.
        tile_index = (
            "hash(host) + high * (high + 1L) div 2 + bigint(high) * inners + low"
        )
        num_tasks = get_shuffle_task_count(host_nodes)
        return (
            host_nodes.join(broadcast_if_small(chunk_counts), "host")
            .withColumn("chunk", F.expr(chunk_id))
            .withColumn(
                "other", F.expr("explode(sequence(if(inner, 0, -inners), outers - 1))")
            )
            .withColumns(
                {"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")}
            )
            .withColumn("task", F.expr(f"int(pmod({tile_index}, {num_tasks}))"))
            .select("task", "host", "low", "high", "chunk", *_CANDIDATE_COLUMNS)
            .repartitionById(num_tasks, "task")
        )

    def _spread(self, rows: DataFrame, verified: DataFrame) -> DataFrame:
        """Join each node's link count and connected component back to its rows."""
        components = connected_components(
            verified.selectExpr("node a", "root b"), self._store
        )
        link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
        linked_nodes = broadcast_if_small(
            self._store(link_counts.join(components, "node"))
        )
        members = self._store(
            rows.join(linked_nodes, "node", "left").selectExpr(
                "key",
                "n_shingles",
                "nvl(links, 0) + copies - 1 AS n_links",
                "nvl(component, node) AS component",
            )
        )
        leader_key = F.min(F.struct(F.col("key.id").isNull(), "key"))["key"].alias(
            "leader"
        )
        leaders = self._store(
            members.filter("n_links > 0").groupBy("component").agg(leader_key)
        )
        with_leaders = members.join(broadcast_if_small(leaders), "component", "left")
        return with_leaders.withColumn("leader", F.coalesce("leader", "key"))


def _compute_sketches(
    texts: list[bytes], width: int, threshold: JaccardThreshold
) -> Iterator[tuple]:
    for shingles in shingle_sets(texts, width):
        max_distances = threshold.reaches(len(shingles))
        sketches = [
            threshold.signatures(shingles, *item) for item in max_distances.items()
        ]
        yield len(shingles), xxhash.xxh3_128_digest(shingles), list(
            max_distances.values()
        ), sketches


def _weighted_shingle_sets(texts: list[bytes], width: int) -> Iterator[tuple]:
    for shingles in shingle_sets(texts, width):
        yield len(shingles) + _SET_OVERHEAD, shingles.view(np.int64)


def _compare_tile(threshold: JaccardThreshold, tile: pa.Table) -> pa.Table:
    """Compare a chunk with itself or another chunk, and return each node's link count and root."""
    nodes, copies, chunks = (
        tile[name].to_numpy() for name in ("node", "copies", "chunk")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    order_key = nodes if low == high else chunks
    left, right = np.nonzero(order_key[:, None] < order_key)
    owned_by_tile = _sets_from_arrow(tile["elsewhere"]).overlaps(left, right) == 0
    left = left[owned_by_tile]
    right = right[owned_by_tile]
    is_linked = threshold.linked(_sets_from_arrow(tile["shingles"]), left, right)
    src = np.concatenate([left[is_linked], right[is_linked]])
    dst = np.concatenate([right[is_linked], left[is_linked]])

    link_counts = np.zeros(len(nodes), np.int64)
    np.add.at(link_counts, src, copies[dst])
    roots = nodes.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
    return pa.table({"node": nodes, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _sets_from_arrow(column: pa.ChunkedArray) -> Sets:
    list_array = column.combine_chunks()
    return Sets(list_array.flatten().to_numpy(), list_array.value_lengths().to_numpy())
