"""Compressed packets for shuffling large numbers of small integer rows.

As individual Spark rows, the n-grams of a corpus would be many times its size and dominate job
runtime. Instead, each task packs all its rows for one ``address`` into a single binary value. To
keep packets large when there are millions of addresses, a task writes to at most ``FAN_OUT``
address ranges, which subsequent shuffles subdivide.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from commitloom.llm.arrays import run_offsets

PACKETS_SCHEMA = "address BIGINT, packet BINARY"
FAN_OUT = 256
MAX_BATCH_ROWS = 1 << 18


def pack(*columns: np.ndarray) -> bytes:
    """Serialize equal-length integer columns into one packet."""
    return next(_pack_slices(columns, slice(None), [0, len(columns[0])]))


def _pack_slices(
    columns: Sequence[np.ndarray], order: np.ndarray | slice, offsets: Sequence[int]
) -> Iterator[bytes]:
    """Reorder the rows by ``order`` and yield one packet per slice delimited by ``offsets``.

    Columns use frame-of-reference encoding: the minimum value, plus deltas from it in as many
    bytes as the largest delta needs. Each byte plane is compressed separately, because low and
    high bytes have different distributions.
    """
    widths, bases, planes = [], [], []
    for column in columns:
        deltas = column[order].astype("<i8")
        bases.append(deltas.min() if len(deltas) else 0)
        deltas -= bases[-1]
        widths.append(-(-int(deltas.view("<u8").max(initial=1)).bit_length() // 8))
        planes.extend(
            deltas.view(np.uint8)[byte::8].copy() for byte in range(widths[-1])
        )
    header = bytes([len(widths), *widths]) + np.array(bases, "<i8").tobytes()
    context = zstandard.ZstdCompressor(level=1)
    for start, end in pairwise(offsets):
        compressor = context.compressobj(len(planes) * (end - start))
        parts = [header]
        for plane in planes:
            parts.append(compressor.compress(plane[start:end]))
            parts.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        yield b"".join((*parts, compressor.flush()))


def unpack(packet: bytes) -> np.ndarray:
    """Deserialize a packet into an int64 array of shape (n_columns, n_rows)."""
    widths = packet[1 : 1 + packet[0]]
    bases = np.frombuffer(packet, "<i8", len(widths), 1 + len(widths))
    planes = np.frombuffer(
        zstandard.decompress(packet[1 + 9 * len(widths) :]), np.uint8
    )
    planes = planes.reshape(sum(widths), -1)
    columns = np.zeros((len(widths), planes.shape[1]), "<i8")
    plane_offset = 0
    for column, width in zip(columns.view(np.uint8), widths):
        for byte in range(width):
            column[byte::8] = planes[plane_offset + byte]
        plane_offset += width
    columns += bases[:, None]
    return columns


def unpack_all(packets: pa.Table) -> np.ndarray:
    """Unpack and concatenate all packets in a table, which must not be empty."""
    return np.hstack([unpack(packet.as_py()) for packet in packets["packet"]])


def partition_by_address(packets: DataFrame) -> DataFrame:
    """Partition and sort packets by address. A skewed address may be split across tasks."""
    return packets.hint("rebalance", "address").sortWithinPartitions("address")


def unpack_by_address(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (address, columns) for consecutive packets with the same address, in bounded chunks."""
    current_address, buffer, n_rows = None, [], 0
    for batch in batches:
        for address, packet in zip(batch["address"].to_pylist(), batch["packet"]):
            if buffer and (address != current_address or n_rows >= MAX_BATCH_ROWS):
                columns, buffer, n_rows = np.hstack(buffer), [], 0
                yield current_address, columns
            buffer.append(unpack(packet.as_py()))
            current_address = address
            n_rows = n_rows + buffer[-1].shape[1]
    if buffer:
        yield current_address, np.hstack(buffer)


class PacketRouter:
    """Routes rows to addresses in ``range(n_addresses)``, in stages of bounded fan-out."""

    def __init__(self, n_addresses: int, fan_out: int = FAN_OUT):
        self._strides = [1]
        while self._strides[0] * fan_out < n_addresses:
            self._strides.insert(0, self._strides[0] * fan_out)

    def send(self, addresses: np.ndarray, *columns: np.ndarray) -> pa.RecordBatch:
        """Pack rows into a ``PACKETS_SCHEMA`` batch for the first stage. Runs inside a task."""
        return _build_packets(addresses, columns, self._strides[0])

    def deliver(self, packets: DataFrame) -> DataFrame:
        """Shuffle and split the packets from ``send`` until each targets a single address."""
        for stride in self._strides[1:]:
            packets = partition_by_address(packets).mapInArrow(
                partial(_relay_packets, stride), PACKETS_SCHEMA
            )
        return packets


def _build_packets(
    addresses: np.ndarray, columns: Sequence[np.ndarray], stride: int
) -> pa.RecordBatch:
    """Build one packet per range of ``stride`` addresses.

    If ``stride`` exceeds 1, an extra column holds each row's address relative to the range start.
    """
    range_ids, relative_addresses = np.divmod(addresses, stride)
    # A task writes to at most 256 consecutive ranges, so the low byte uniquely identifies each.
    order = np.argsort(range_ids.astype(np.uint8), kind="stable")
    offsets = run_offsets(range_ids[order])
    columns = [*columns, relative_addresses] if stride > 1 else columns
    packets = pa.array(_pack_slices(columns, order, offsets.tolist()), pa.binary())
    return pa.record_batch(
        {"address": range_ids[order[offsets[:-1]]] * stride, "packet": packets}
    )


def _relay_packets(
    stride: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for base_address, (*columns, relative_addresses) in unpack_by_address(batches):
        yield _build_packets(base_address + relative_addresses, columns, stride)
