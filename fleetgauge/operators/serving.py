"""Dashboard queries over the history table. Unless noted, "latest" means the highest ``id``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge import policy
from fleetgauge.functions.text import default_if_empty
from fleetgauge.functions.times import seconds_between
from fleetgauge.operators.readings import (
    NODE_KEY,
    filter_named_nodes,
    with_parsed_timestamp,
)
from fleetgauge.plans.ordering import SplitOrder
from fleetgauge.plans.picks import get_last_row, get_last_rows, with_row_number
from fleetgauge.plans.scratch import materialize
from fleetgauge.plans.skew import HotKeys
from fleetgauge.sources.schemas import HISTORY, MEASURES, NODE_AND_MODEL

FEED_ROWS = 200
PRELOAD_ROWS = 20

# Columns returned by a node history request.
RESPONSE_COLUMNS = [column for column in HISTORY if column != "requests_completed"]

_PAGE_ROWS = 10_000


def get_latest_feed(history: DataFrame, feed_rows: int = FEED_ROWS) -> DataFrame:
    """Return each node's latest row among the table's latest ``feed_rows``, newest first."""
    newest_first = F.desc("id")
    feed = history.orderBy(newest_first).limit(feed_rows)
    recency_rank = F.row_number().over(
        Window.partitionBy(_feed_name()).orderBy(newest_first)
    )
    return (
        feed.withColumn("age", recency_rank)
        .filter("age = 1")
        .withColumn("position", F.row_number().over(Window.orderBy(newest_first)))
        .selectExpr("position", *NODE_AND_MODEL, *MEASURES)
    )


def get_latest_per_node(history: DataFrame, feed_rows: int = FEED_ROWS) -> DataFrame:
    """Return each node's latest row, flagged ``in_feed`` if it is recent enough for the feed."""
    latest = get_last_row(history.withColumn("node", _feed_name()), ["node"], ["id"])
    return latest.selectExpr(*HISTORY).withColumn(
        "in_feed", in_feed(history, feed_rows)
    )


def get_node_history(history: DataFrame, node: str, limit: int = 0) -> DataFrame:
    """Return a node's latest ``limit`` rows (all if ``limit <= 0``), numbered oldest first."""
    df = history.filter(F.col("instance_id") == node).select(*RESPONSE_COLUMNS)
    return (
        get_last_rows(df, NODE_KEY, ["id"], limit)
        if limit > 0
        else with_row_number(df, ["id"])
    )


def node_list(history: DataFrame) -> DataFrame:
    """Return the distinct node names in the history, numbered in code point order."""
    return with_row_number(
        materialize(filter_named_nodes(history).select("instance_id").distinct()),
        NODE_KEY,
    )


def get_recent_rows(history: DataFrame, limit: int = PRELOAD_ROWS) -> DataFrame:
    """Return the latest ``limit`` rows of every named node, as in ``get_node_history``."""
    df = get_last_rows(
        filter_named_nodes(history).select(*RESPONSE_COLUMNS), NODE_KEY, ["id"], limit
    )
    return df.withColumn("position", F.col("position").cast("int"))


def answer_requests(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return the response rows for each distinct requested pair of node and ``row_limit``.

    The history is ranked once, and each request joins only the pages of ranks it needs. The join
    therefore scales with the response size, and a hot node's pages are spread over many tasks.
    """
    df = history.select(*RESPONSE_COLUMNS)
    ranked = SplitOrder.fit(df, NODE_KEY, ["id"]).reversed().number(df, "rank")
    ranked = ranked.withColumn("page", F.expr(f"(rank - 1) div {_PAGE_ROWS}"))
    requested_pages = (
        requests.selectExpr("instance_id", "greatest(row_limit, 0) AS row_limit")
        .distinct()
        .join(history.groupBy("instance_id").count(), NODE_KEY)
        .withColumn("answer_rows", F.expr("least(nullif(row_limit, 0), count)"))
        .withColumn(
            "page", F.expr(f"explode(sequence(0, (answer_rows - 1) div {_PAGE_ROWS}))")
        )
    )
    return (
        ranked.join(requested_pages, ["instance_id", "page"])
        .filter("rank <= answer_rows")
        .selectExpr(
            "row_limit", "answer_rows - rank + 1 AS position", *RESPONSE_COLUMNS
        )
    )


def get_state_as_of(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Return the node's last reported state and its age as of each request.

    This as-of join unions requests and states into one timeline per node and forward-fills the
    state, which avoids joining each request to all earlier states.
    """
    states = (
        with_parsed_timestamp(history, "last_update_time", "at")
        .filter("at IS NOT NULL")
        .selectExpr(
            "instance_id",
            "at",
            "id",
            "struct(at, id, peak_vram_usage, avg_ttft_ms) AS state",
        )
    )
    request_events = requests.selectExpr(
        "instance_id", "requested_at AS at", "request_id"
    )
    timeline = states.unionByName(request_events, allowMissingColumns=True)
    hot_keys = HotKeys.find(
        history.select(NODE_KEY).union(requests.select(NODE_KEY)), NODE_KEY
    )
    # States have a null request_id, so they sort before requests with the same timestamp.
    order = SplitOrder.around(hot_keys, timeline, ["at", "request_id", "id"])
    return (
        order.running(timeline, maxima={"latest": "state"})
        .filter("request_id IS NOT NULL")
        .select(
            "request_id",
            "instance_id",
            F.col("at").alias("requested_at"),
            F.col("latest.id").alias("history_id"),
            "latest.peak_vram_usage",
            "latest.avg_ttft_ms",
            seconds_between("latest.at", "at").alias("age_s"),
        )
    )


def get_latest_per_poll(
    history: DataFrame, start: Column, polls: list[int], limit: int
) -> DataFrame:
    """Return the latest ``limit`` rows with ``start`` before each ``poll``, numbered oldest first.

    Rows between consecutive polls are reduced to ``limit`` before being exploded to later polls.
    """
    first_poll = F.array_min(F.filter(F.lit(polls), lambda poll: poll > start))
    df = history.select(*HISTORY, first_poll.alias("first_poll"))
    candidates = get_last_rows(df, ["first_poll"], ["id"], limit)
    eligible_poll = F.explode(
        F.filter(F.lit(polls), lambda poll: poll >= F.col("first_poll"))
    )
    return get_last_rows(
        candidates.select(*HISTORY, eligible_poll.alias("poll")),
        ["poll"],
        ["id"],
        limit,
    )


def get_feed_per_poll(poll_rows: DataFrame) -> DataFrame:
    """Compute ``get_latest_feed`` for each poll from the output of ``get_latest_per_poll``."""
    latest = get_last_row(
        poll_rows.withColumn("node", _feed_name()), ["poll", "node"], ["id"]
    )
    position = F.row_number().over(Window.partitionBy("poll").orderBy(F.desc("id")))
    return latest.withColumn("position", position).drop("node")


def in_feed(history: DataFrame, feed_rows: int = FEED_ROWS) -> Column:
    """Return a predicate for the latest ``feed_rows`` rows. The cutoff subquery reads only ids."""
    latest_ids = history.select("id").orderBy(F.desc("id")).limit(feed_rows)
    return F.col("id") >= latest_ids.agg(F.min("id")).scalar()


def _feed_name() -> Column:
    return default_if_empty("instance_id", policy.UNNAMED_NODE)
