"""Stored delivery logs handed to streams in the order in which their rows arrived.

A stream reads a folder to which files are added. An :class:`ArrivalFeed` adds
the rows of stored logs to such folders, one span of arrival after another,
for back-tests and for catching up on history; the streams themselves use
Spark's ordinary file source.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintage.schemas import DAY_MS, HOUR_MS

HOUR_COLUMN = "arrival_hour"            # start of the hour of arrival, epoch ms
WATERMARK_COLUMN = "hour_watermark"
_ADDED = [T.StructField(HOUR_COLUMN, T.LongType()), T.StructField(WATERMARK_COLUMN, T.LongType())]


def _hour_of_arrival() -> Column:
    return (F.col("arrival") - F.pmod("arrival", F.lit(HOUR_MS))).alias(HOUR_COLUMN)


def arrival_spans(logs: Sequence[DataFrame], max_rows: int = 10_000_000, max_ms: int = 7 * DAY_MS,
                  cuts: Sequence[int] = (), last_alone: bool = True) -> list[tuple[int, int]]:
    """Spans of whole hours of arrival that cover the logs, one for each run of a job.

    A span has at most ``max_rows`` rows, unless a single hour has more, and at
    most ``max_ms``: every run has a fixed cost of seconds, so quiet history goes
    in long spans and busy history in short ones. Spans also end at each of
    ``cuts`` and, with ``last_alone``, before the last hour: a stream's last batch
    then runs with the watermark of that hour.
    """
    sizes: dict[int, int] = {}
    for log in logs:
        for r in log.groupBy(_hour_of_arrival()).count().collect():    # one row per hour
            sizes[r[HOUR_COLUMN]] = sizes.get(r[HOUR_COLUMN], 0) + r["count"]
    spans: list[tuple[int, int]] = []
    held, last = 0, max(sizes, default=0)
    for hour in sorted(sizes):
        start = spans[-1][0] if spans else hour
        if (not spans or (last_alone and hour == last) or held + sizes[hour] > max_rows or hour + HOUR_MS - start > max_ms
                or any(start < c <= hour for c in cuts)):
            spans.append((hour, hour + HOUR_MS))
            held = 0
        spans[-1] = spans[-1][0], hour + HOUR_MS
        held += sizes[hour]
    return spans


@dataclass
class Log:
    """A stored log with ``arrival`` and ``timestamp`` columns, and the folder that its rows go to."""
    rows: DataFrame
    folder: str
    delay_ms: int                       # disorder that the log's watermark tolerates
    latest: int | None = None           # greatest event time among the rows handed over so far

    def stream(self) -> DataFrame:
        """The folder as a file stream."""
        schema = T.StructType([*self.rows.schema.fields, *_ADDED])
        return self.rows.sparkSession.readStream.schema(schema).parquet(self.folder)


class ArrivalFeed:
    """Hands over several logs side by side.

    Every row also gets the hour in which it arrived and the watermark of that
    hour: the lower of each log's greatest event time in earlier hours, less its
    delay, or 0 for a log without earlier rows. A stream that gets many hours at
    once can so treat each as a batch of its own.
    """

    def __init__(self, *logs: Log):
        self.logs = logs

    def periods(self, **limits) -> list[tuple[int, int]]:
        """The spans to :meth:`add` one after another; see :func:`arrival_spans`."""
        return arrival_spans([log.rows for log in self.logs], **limits)

    def add(self, start: int, end: int) -> bool:
        """Hand over the rows that arrived from ``start`` until before ``end``; false if there are none."""
        hour = _hour_of_arrival()
        # A range on the raw column reaches the Parquet scan, which skips what lies outside in logs ordered by arrival.
        rows = [log.rows.where((F.col("arrival") >= start) & (F.col("arrival") < end)) for log in self.logs]
        latest = [r.groupBy(hour).agg(F.max("timestamp").alias("latest")).withColumn("log", F.lit(i)) for i, r in enumerate(rows)]
        hours: dict[int, dict[int, int | None]] = {}
        for part in latest:
            for r in part.collect():    # one row per hour
                hours.setdefault(r[HOUR_COLUMN], {})[r["log"]] = r["latest"]
        if not hours:
            return False
        marks = {}
        for h in sorted(hours):
            marks[h] = min(0 if log.latest is None else log.latest - log.delay_ms for log in self.logs)
            for i, t in hours[h].items():
                if t is not None:
                    self.logs[i].latest = max(t, self.logs[i].latest if self.logs[i].latest is not None else t)
        watermark = F.create_map(*(F.lit(x).cast("long") for x in chain(*marks.items())))
        for log, part in zip(self.logs, rows):
            (part.select("*", hour).withColumn(WATERMARK_COLUMN, F.element_at(watermark, F.col(HOUR_COLUMN)))
             .write.mode("append").parquet(log.folder))
        return True
