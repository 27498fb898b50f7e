"""Shuffle small records as compressed integer arrays when there are too many for one row each.

A sender emits one packet per *lane*, a contiguous range of targets. With at most ``fan_out``
targets, each target has its own lane. With more, relay stages collect each lane's packets and
repartition them into narrower lanes. A sender therefore never emits more than ``fan_out`` rows,
and packets stay large at any input size.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from quotemill.llm.arrays import run_start_mask

FAN_OUT = 512
MAX_TASKS_PER_CORE = 64
PACKET_SCHEMA = "sender bigint, lane bigint, columns array<binary>"


def pack_integers(values: np.ndarray) -> bytes:
    """Encode integers as compressed byte planes, which store small values compactly."""
    unsigned = values.astype("<u8")
    planes = unsigned.view(np.uint8).reshape(-1, 8).T
    width = max(1, (int(unsigned.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + b"".join(
        zstandard.compress(p.tobytes(), 1) for p in planes[:width]
    )


def unpack_integers(packed: bytes) -> np.ndarray:
    """Decode the output of :func:`pack_integers` into signed 64-bit integers."""
    reader = zstandard.ZstdDecompressor().stream_reader(
        packed[1:], read_across_frames=True
    )
    planes = np.frombuffer(reader.read(), np.uint8).reshape(packed[0], -1)
    values = np.zeros((planes.shape[1], 8), np.uint8)
    for byte_index, plane in enumerate(planes):
        values[:, byte_index] = plane
    return values.view("<i8").ravel()


def decode_packets(packets: pa.Table) -> list[np.ndarray]:
    """Decode one or more packets into arrays: the targets, followed by each payload column."""
    columns = zip(*packets["columns"].to_pylist())
    return [
        np.concatenate([unpack_integers(chunk) for chunk in chunks])
        for chunks in columns
    ]


def spread(df: DataFrame, key: str, n_tasks: float) -> DataFrame:
    """Repartition by ``key`` with an explicit partition count to prevent coalescing.

    Use this for groups that need far more compute than their byte size suggests. The count is
    capped because a task processes its groups sequentially, so extra tasks add nothing once all
    cores are busy.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    max_partitions = max(
        shuffle_partitions, MAX_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return df.repartition(min(math.ceil(n_tasks), max_partitions), key)


@dataclass(frozen=True)
class Exchange:
    """A multi-stage shuffle that routes records to targets 0 through ``n_targets - 1``."""

    n_targets: int
    fan_out: int = FAN_OUT

    def packets(
        self, sender: int, targets: np.ndarray, *columns: np.ndarray
    ) -> pa.RecordBatch:
        """Encode records as :data:`PACKET_SCHEMA` rows, preserving order within each target."""
        return _split_into_packets(sender, self._lane_widths()[0], [targets, *columns])

    def delivered(self, packets: DataFrame) -> DataFrame:
        """Route packets through the relay stages until each ``lane`` is a single target."""
        for width, next_width in pairwise(self._lane_widths()):
            packets = _relay_packets(packets, width, next_width)
        return packets

    def _lane_widths(self) -> list[int]:
        widths = [1]
        while widths[0] * self.fan_out < self.n_targets:
            widths.insert(0, widths[0] * self.fan_out)
        return widths


def _split_into_packets(
    sender: int, width: int, columns: list[np.ndarray]
) -> pa.RecordBatch:
    order = np.argsort(columns[0], kind="stable")
    lanes = columns[0][order].astype(np.int64) // width
    lane_starts = np.flatnonzero(run_start_mask(lanes))
    lane_indices = (
        order[start:stop] for start, stop in pairwise([*lane_starts, len(order)])
    )
    packed = [
        [pack_integers(column[indices]) for column in columns]
        for indices in lane_indices
    ]
    return pa.record_batch(
        {
            "sender": np.full(len(lane_starts), sender, np.int64),
            "lane": lanes[lane_starts],
            "columns": pa.array(packed, pa.list_(pa.binary())),
        }
    )


def _relay_packets(packets: DataFrame, width: int, next_width: int) -> DataFrame:
    """Repartition packets from lanes of ``width`` targets into lanes of ``next_width`` targets.

    A lane has as many relays as targets, so each relay holds about as much data as one target.
    """

    def repack(group: pa.Table) -> pa.Table:
        return pa.table(
            _split_into_packets(
                group["relay"][0].as_py(), next_width, decode_packets(group)
            )
        )

    assigned = packets.withColumn("relay", pmod(xxhash64("sender"), lit(width)))
    return assigned.groupBy("lane", "relay").applyInArrow(repack, PACKET_SCHEMA)
