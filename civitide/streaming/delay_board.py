"""The materialized delay board, refreshed as predictions arrive and the clock advances."""

from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civitide.defaults import TIMEZONE
from civitide.functions.times import (
    to_local_date,
    from_epoch_micros,
    to_utc,
    to_epoch_micros,
)
from civitide.operators.joins import bloom_prefilter
from civitide.operators.ranking import latest_per_key
from civitide.operators.transit import boards
from civitide.operators.transit.feed import PREDICTIONS
from civitide.scratch import save_table
from civitide.sinks.feed_table import FeedTable
from civitide.sinks.snapshots import SnapshotStore


class DelayBoard:
    """Upserts each batch of predictions and fully rewrites the board.

    ``schedule`` contains the trips, stop times, stops and routes. The as-of time is the feed's
    latest ``received_at``, capped at ``until`` if given. It is stored with each snapshot, so it
    never decreases, even across restarts.

    The board can't be maintained as a running minimum, because the earliest predictions expire.
    Instead, upcoming predictions are stored alongside it, and a refresh reads those plus the batch.
    History is read only for the day partitions that could hold a newer version of a batch message.
    """

    name = "delay_board"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feed_stops: DataFrame,
        schedule: list[DataFrame],
        zone: str = TIMEZONE,
        until: datetime | None = None,
    ):
        self.spark = spark
        self.predictions = FeedTable(
            spark, root, PREDICTIONS, dated_by="published_epoch_time"
        )
        self.feed_stops = feed_stops
        self.schedule = schedule
        self.zone = zone
        self.until = until and to_utc(until)
        self._boards = SnapshotStore(spark, f"{root}/{self.name}")
        self._cached: dict[date, boards.DaySchedule] = {}

    @property
    def as_of(self) -> datetime | None:
        """The as-of time of the latest snapshot, or None if there is no snapshot."""
        latest = self._boards.commits.latest()
        return latest and from_epoch_micros(int(latest.label))

    def apply(self, messages: DataFrame) -> None:
        """Process one micro-batch of arrival messages."""
        # Use the stored batch for column pruning; the streaming batch would read every column.
        batch, rejected = self.predictions.store(messages)
        times = batch.select("received_at").union(rejected.select("received_at"))
        (micros,) = times.select(
            F.coalesce(F.max(F.unix_micros("received_at")), F.lit(0))
        ).first()
        max_received_at = from_epoch_micros(micros)
        self.refresh(min(max_received_at, self.until or max_received_at), batch)

    def refresh(self, as_of: datetime, batch: DataFrame | None = None) -> None:
        """Write a board snapshot for ``as_of`` or the stored as-of time, whichever is later."""
        as_of = max(to_utc(as_of), self.as_of or to_utc(as_of))
        candidates = [self._boards.read("ahead")] if self.as_of or batch is None else []
        if batch is not None:
            # read_rivals covers the latest versions of the batch's upcoming predictions. Other
            # batch rows only matter if they may supersede a stored upcoming prediction.
            upcoming_keys = [
                boards.filter_upcoming_predictions(df, as_of).select(*PREDICTIONS.keys)
                for df in candidates
            ]
            candidates += [
                bloom_prefilter(batch, keys, words=2**20) for keys in upcoming_keys
            ]
            candidates.append(
                self.predictions.table.read_rivals(
                    boards.filter_upcoming_predictions(batch, as_of)
                )
            )
        versions = reduce(DataFrame.unionByName, candidates)
        latest = latest_per_key(versions, PREDICTIONS.keys, PREDICTIONS.version)
        with self._boards.replace(label=str(to_epoch_micros(as_of))) as snapshot_dir:
            upcoming = save_table(
                boards.filter_upcoming_predictions(latest, as_of),
                f"{snapshot_dir}/ahead",
            )
            board = boards.delay_board(
                boards.next_predicted_arrivals(upcoming, self.feed_stops, as_of),
                boards.next_scheduled_arrivals(self._day_schedule(as_of), as_of),
                as_of,
                self.zone,
            )
            save_table(board, f"{snapshot_dir}/board")

    def read(self) -> DataFrame:
        """Return the latest committed board."""
        return boards.sort_delay_board(self._boards.read("board"))

    def close(self) -> None:
        """Unpersist the cached schedule."""
        for day_schedule in self._cached.values():
            day_schedule.calls.unpersist()
        self._cached = {}

    def _day_schedule(self, as_of: datetime) -> boards.DaySchedule:
        """Return the day's schedule, cached to avoid joining stop times to trips in every batch."""
        local_date = to_local_date(as_of, self.zone)
        if local_date not in self._cached:
            self.close()
            self._cached[local_date] = boards.build_day_schedule(
                *self.schedule, as_of, self.zone
            )
            self._cached[local_date].calls.persist()
        return self._cached[local_date]
