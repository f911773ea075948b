"""Streaming segment statistics for signal files with late or duplicate blocks.

Deduplicating by key would keep one state entry for every sample ever seen. Instead, each segment's
state holds a bitmap of seen lines, one bit per line, and exact integer sums of its readings.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, pmod
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from foldspar.operators.signal import SEGMENT_ROWS
from foldspar.streaming.runtime import upsert_stream, deduplicate_within_partitions

_STATE_SCHEMA = (
    "seen binary, rows bigint, count bigint, total bigint, squares bigint, low int, high int, "
    "clock_line bigint, clock double"
)
_OUTPUT_SCHEMA = (
    "file_id bigint, segment_no bigint, row_count bigint, is_full boolean, value_count bigint, "
    "mean double, std double, min_value smallint, max_value smallint, last_time_to_failure double"
)


def file_segments(
    signal: DataFrame,
    folder: str,
    segment_lines: int = SEGMENT_ROWS,
    every: str | None = None,
) -> DataFrame:
    """Compute statistics per file and segment of ``segment_lines`` consecutive line numbers."""

    def update_segment(
        key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        empty_bitmap = bytes(math.ceil(segment_lines / 8))
        segment = (
            _SegmentState(*state.get) if state.exists else _SegmentState(empty_bitmap)
        )
        for samples in batches:
            segment.add(samples)
        state.update(astuple(segment))
        row = {
            "file_id": key[0],
            "segment_no": key[1],
            **segment.figures(segment_lines),
        }
        yield pd.DataFrame([row])

    line_offset = pmod(col("line_no") - 1, lit(segment_lines))
    updates = (
        deduplicate_within_partitions(signal)
        .select("*", line_offset.cast("int").alias("line"))
        .withColumn("segment_no", expr(f"(line_no - 1 - line) DIV {segment_lines}"))
        .drop("line_no")
        .groupBy("file_id", "segment_no")
        .applyInPandasWithState(
            update_segment,
            _OUTPUT_SCHEMA,
            _STATE_SCHEMA,
            "update",
            GroupStateTimeout.NoTimeout,
        )
    )
    return upsert_stream(updates, ["file_id", "segment_no"], folder, every)


@dataclass
class _SegmentState:
    seen: bytes
    rows: int = 0
    count: int = 0
    total: int = 0
    squares: int = 0
    low: int = 2**15
    high: int = -(2**15) - 1
    clock_line: int = -1
    clock: float | None = None

    def add(self, samples: pd.DataFrame) -> None:
        seen = np.unpackbits(np.frombuffer(self.seen, np.uint8))
        unseen = samples[seen[samples["line"].to_numpy()] == 0].drop_duplicates("line")
        seen[unseen["line"].to_numpy()] = 1
        self.seen = np.packbits(seen).tobytes()
        self.rows += len(unseen)

        readings = unseen["acoustic_data"].dropna().to_numpy(np.int64)
        self.count += len(readings)
        self.total += int(readings.sum())
        self.squares += int(readings @ readings)
        self.low = int(readings.min(initial=self.low))
        self.high = int(readings.max(initial=self.high))

        later_samples = unseen[
            unseen["time_to_failure"].notna() & (unseen["line"] > self.clock_line)
        ]
        if len(later_samples):
            last_index = later_samples["line"].argmax()
            self.clock_line = int(later_samples["line"].iloc[last_index])
            self.clock = float(later_samples["time_to_failure"].iloc[last_index])

    def figures(self, segment_lines: int) -> dict:
        n = self.count
        variance_numerator = n * self.squares - self.total**2
        return {
            "row_count": self.rows,
            "is_full": self.rows == segment_lines,
            "value_count": n,
            "mean": self.total / n if n else None,
            "std": math.sqrt(variance_numerator / (n * (n - 1))) if n > 1 else None,
            "min_value": self.low if n else None,
            "max_value": self.high if n else None,
            "last_time_to_failure": self.clock,
        }
