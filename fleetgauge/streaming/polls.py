"""Serves periodic dashboard polls while the stream writes to the history."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge import policy
from fleetgauge.functions.times import MICROS_PER_SECOND, epoch_micros, from_micros
from fleetgauge.operators import serving
from fleetgauge.sources.schemas import MEASURES, NODE_AND_MODEL
from fleetgauge.sources.tables import Delivery
from fleetgauge.streaming.ingest import FileIngest

_POLL_RESULT_SCHEMA = {
    "poll_at": "timestamp_ntz",
    "read_kind": "string",
    "position": "int",
}
_POLL_MICROS = policy.POLL_SECONDS * MICROS_PER_SECOND
_POLLS_PER_CHUNK = 32
# Deliveries from this source are numbered by their last poll's timestamp, in microseconds.
_POLLS = "polls"


class PolledIngest(FileIngest):
    """Also writes ``answers``: the feed and one node's rows as of each poll.

    A poll occurs at the end of every 30-second interval in which a file arrived. It is served from
    the published history as soon as the stream advances past it. Requires files in arrival order.
    """

    def __init__(self, spark: SparkSession, output: str, node: str, limit: int) -> None:
        if limit < 1:
            raise ValueError("A poll must ask for at least one row of the node")
        super().__init__(spark, output)
        self.node, self.limit = node, limit
        self.answers = self._table(
            "answers", _POLL_RESULT_SCHEMA | NODE_AND_MODEL | MEASURES
        )
        self._waiting = self._table("waiting_polls", {"poll": "bigint"})

    def write(self, batch: DataFrame, delivery: Delivery) -> None:
        super().write(batch, delivery)
        arrival_micros = epoch_micros("arrived_at")
        poll_time = (
            arrival_micros - F.pmod(arrival_micros, F.lit(_POLL_MICROS)) + _POLL_MICROS
        )
        self._waiting.replace(
            self._unanswered().union(batch.select(poll_time)).distinct(), delivery
        )
        self._answer(but_last=True)

    def finish(self) -> None:
        self._answer(but_last=False)

    def result(self) -> DataFrame:
        return self.answers.read()

    def _unanswered(self) -> DataFrame:
        pending = self._waiting.read()
        last_served = self.answers.last_number(_POLLS)
        return (
            pending
            if last_served is None
            else pending.filter(F.col("poll") > last_served)
        )

    def _answer(self, but_last: bool) -> None:
        """Serve pending polls in bounded chunks, skipping the latest if ``but_last`` is set."""
        while True:
            chunk = self._unanswered().orderBy("poll").limit(_POLLS_PER_CHUNK).collect()
            if not (poll_times := [row.poll for row in chunk[: len(chunk) - but_last]]):
                return
            feed = serving.get_feed_per_poll(
                self._seen(poll_times, serving.FEED_ROWS, F.lit(True))
            )
            node_rows = self._seen(
                poll_times, self.limit, F.col("instance_id") == self.node
            )
            results = feed.withColumn("read_kind", F.lit("feed")).unionByName(
                node_rows.withColumn("read_kind", F.lit("node"))
            )
            delivery = Delivery(_POLLS, poll_times[-1])
            self.answers.append(
                results.withColumn("poll_at", from_micros("poll")), delivery
            )

    def _seen(self, poll_times: list[int], limit: int, predicate: Column) -> DataFrame:
        """Return the latest ``limit`` rows matching ``predicate`` as of each poll.

        Only the first poll's rows and any later ones need to be read.
        """
        start_micros = F.coalesce(epoch_micros("batch_start"), F.lit(poll_times[0] - 1))
        recent = self.history.newest(
            limit, counted=predicate & (start_micros < poll_times[0])
        ).filter(predicate)
        return serving.get_latest_per_poll(recent, start_micros, poll_times, limit)
