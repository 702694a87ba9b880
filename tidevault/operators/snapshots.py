"""Point-in-time snapshots of each key at regular calendar dates."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    col,
    floor,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    month,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
    year,
)

from tidevault.functions.times import utc_day
from tidevault.operators.picks import last_per_key


@dataclass(frozen=True)
class SnapshotCalendar:
    """Snapshots at midnight UTC on day 1 of every ``months``-th month, from ``first`` to ``last``.

    ``inclusive`` controls whether a snapshot includes events at exactly the snapshot time.
    """

    first: date
    last: date
    months: int = 1
    inclusive: bool = True

    def __post_init__(self) -> None:
        if self.first.day != 1 or self.last < self.first or self.months < 1:
            raise ValueError(
                "a calendar starts on the first of a month and runs forward"
            )

    def __len__(self) -> int:
        month_span = (
            (self.last.year - self.first.year) * 12 + self.last.month - self.first.month
        )
        return month_span // self.months + 1

    def date_at(self, index: Column) -> Column:
        return add_months(lit(self.first), index * self.months)

    def first_index_seeing(self, event_ts: Column) -> Column:
        """Return the index of the first snapshot to include the event, or ``len(self)`` if none."""
        day = utc_day(
            timestamp_micros(unix_micros(event_ts) - 1) if self.inclusive else event_ts
        )
        elapsed_months = (
            (year(day) - self.first.year) * 12 + month(day) - self.first.month
        )
        index = floor(elapsed_months / self.months).cast("int") + 1
        return least(greatest(index, lit(0)), lit(len(self)))


def states_with_snapshot_dates(
    events_df: DataFrame,
    key_col: str,
    time_col: str,
    tiebreakers: Sequence[str],
    calendar: SnapshotCalendar,
) -> DataFrame:
    """Return each key's latest event as of each snapshot, with its snapshot indexes in ``dates``.

    Events are first deduplicated to the latest per key and period, so each window partition has
    at most one row per snapshot. Perform any joins before exploding ``dates``.
    """
    next_index = lead("_from", 1, len(calendar)).over(
        Window.partitionBy(key_col).orderBy("_from")
    )
    latest_df = last_per_key(
        _with_first_snapshot_index(events_df, key_col, time_col, calendar),
        [key_col, "_from"],
        [time_col, *tiebreakers],
    )
    return latest_df.select(
        *events_df.columns, sequence("_from", next_index - 1).alias("dates")
    )


def latest_times_by_snapshot(
    events_df: DataFrame, key_col: str, time_col: str, calendar: SnapshotCalendar
) -> DataFrame:
    """Return one row per key, where ``times[i]`` is its latest event time as of snapshot ``i``."""
    latest_times = [
        F.max(when(col("_from") <= index, col(time_col)))
        for index in range(len(calendar))
    ]
    return (
        _with_first_snapshot_index(events_df, key_col, time_col, calendar)
        .groupBy(key_col)
        .agg(array(latest_times).alias("times"))
    )


def _with_first_snapshot_index(
    events_df: DataFrame, key_col: str, time_col: str, calendar: SnapshotCalendar
) -> DataFrame:
    """Add each event's first snapshot index as ``_from``, dropping events in no snapshot."""
    return (
        events_df.filter(isnotnull(key_col) & isnotnull(time_col))
        .withColumn("_from", calendar.first_index_seeing(col(time_col)))
        .filter(col("_from") < len(calendar))
    )
