"""Count late records on the live topic with keyed state and timers.

Each topic partition keeps the latest record time so far and a count for each hour that
is still open. A timer closes an hour when the watermark has passed its end: it is
written once and leaves the state.

Needs the RocksDB state store (``murmur.session.build_session`` sets it).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from murmur.session import ship_package
from murmur.streaming.live import EVENT_TIME_DELAY, NO_TIME_TYPE

_HOUR = 3_600_000_000  # microseconds


def count_late(times: np.ndarray, latest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """For record times in order of offset, after others up to ``latest``: the hours
    they fall in, the records and the late ones of each, and the latest time."""
    so_far = np.maximum.accumulate(np.append(latest, times))
    hours, where = np.unique(times // _HOUR, return_inverse=True)
    return hours, np.bincount(where), np.bincount(where, times < so_far[:-1]).astype(np.int64), int(so_far[-1])


class LateArrivals(StatefulProcessor):
    """State of one topic partition. A micro-batch's records are put in order by their
    offsets; offsets up to the last one are copies, since partitions are read in order."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "offset long, time long")
        self.open = handle.getMapState("open", "hour long", "records long, late long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        offset, latest = self.last.get() if self.last.exists() else (np.iinfo(np.int64).min, np.iinfo(np.int64).min)
        batch = np.concatenate([part[["offset", "time"]].to_numpy(np.int64) for part in rows])
        offsets, first = np.unique(batch[:, 0], return_index=True)
        first = first[offsets > offset]
        if len(first):
            hours, records, late, latest = count_late(batch[first, 1], latest)
            for hour, n, n_late in zip(hours.tolist(), records.tolist(), late.tolist()):
                if self.open.containsKey((hour,)):
                    before = self.open.getValue((hour,))
                    n, n_late = n + before[0], n_late + before[1]
                else:
                    self.handle.registerTimer((hour + 1) * _HOUR // 1000)
                self.open.updateValue((hour,), (n, n_late))
            self.last.update((int(offsets[-1]), latest))
        return iter([])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        hour = expiredTimerInfo.getExpiryTimeInMs() * 1000 // _HOUR - 1
        records, late = self.open.getValue((hour,))
        self.open.removeKey((hour,))
        yield pd.DataFrame({"topic": [key[0]], "partition": [key[1]], "hour": [hour], "records": [records], "late": [late]})


def late_arrival_monitor(envelopes: DataFrame, delay: str = EVENT_TIME_DELAY) -> DataFrame:
    """Per topic partition and UTC hour of record time: records, and those that are
    older than a record before them in their partition (late). An hour is emitted once,
    when the watermark, ``delay`` behind the latest time, has passed it.

    Records without a time are left out. The records that one micro-batch holds of a
    partition are ordered in one task; bound them with the topic's
    ``max_offsets_per_trigger``."""
    ship_package(envelopes.sparkSession)
    timed = envelopes.where(F.col("timestampType") != NO_TIME_TYPE).withWatermark("timestamp", delay)
    timed = timed.select("topic", "partition", "offset", F.unix_micros("timestamp").alias("time"), "timestamp")
    counted = timed.groupBy("topic", "partition").transformWithStateInPandas(
        LateArrivals(), "topic string, partition int, hour long, records long, late long", outputMode="Append", timeMode="EventTime"
    )
    return counted.select("topic", "partition", F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "records", "late")
