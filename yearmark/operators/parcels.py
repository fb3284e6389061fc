"""Serialize tuples of NumPy arrays as single rows, which Spark shuffles and stores far faster than a row per value."""

import io
import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

MESSAGE_SCHEMA = "address int, parcel binary"
SLICE_SCHEMA = "slice binary"
# Spark puts 10,000 rows in an Arrow batch, so this size keeps batches small enough to reuse their buffers.
SLICE_BYTES = 512


def serialize_message(address: int, arrays: Any) -> pa.RecordBatch:
    """Serialize `arrays` into a single `MESSAGE_SCHEMA` row."""
    return serialize_messages([(address, arrays)]).to_batches()[0]


def serialize_messages(messages: Iterable[tuple[int, Any]]) -> pa.Table:
    """Serialize each (address, arrays) pair into a `MESSAGE_SCHEMA` row."""
    rows = [
        {"address": address, "parcel": pickle.dumps(arrays)}
        for address, arrays in messages
    ]
    return pa.Table.from_pylist(
        rows, pa.schema({"address": pa.int32(), "parcel": pa.binary()})
    )


def deserialize_messages(batches: Iterable[pa.RecordBatch | pa.Table]) -> Iterator[Any]:
    """Unpickle message payloads. Use only on rows serialized by this job's own tasks."""
    return (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch["parcel"]
    )


def sliced(arrays: Any) -> pa.RecordBatch:
    """Serialize a large, frequently read payload into `SLICE_SCHEMA` rows, which must stay together and in order."""
    payload = pa.py_buffer(pickle.dumps(arrays))
    offsets = np.append(np.arange(0, len(payload), SLICE_BYTES), len(payload))
    slices = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), payload]
    )
    return pa.record_batch({"slice": slices.cast(pa.binary())})


def deserialize_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[Any]:
    """Unpickle payloads sliced by this job's own tasks, regardless of batch boundaries."""
    stream = io.BufferedReader(_SliceReader(batches))
    while stream.peek(1):
        yield pickle.load(stream)


class _SliceReader(io.RawIOBase):
    """A byte stream over consecutive slices that holds only one batch in memory."""

    def __init__(self, batches: Iterable[pa.RecordBatch]):
        self._batches = filter(len, batches)
        self._current = pa.BufferReader(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            not (bytes_read := self._current.readinto(buffer))
            and (batch := next(self._batches, None)) is not None
        ):
            slices = batch["slice"].cast(pa.large_binary())
            _, offsets, data = slices.buffers()
            start, stop = np.frombuffer(offsets, np.int64)[
                [slices.offset, slices.offset + len(slices)]
            ].tolist()
            self._current = pa.BufferReader(data[start:stop])
        return bytes_read


def collect_messages(messages: DataFrame) -> list:
    """Collect and deserialize messages on the driver. The caller must bound their total size."""
    return list(deserialize_messages([messages.toArrow()]))


def exchange_messages(
    messages: DataFrame,
    num_partitions: int,
    handler: Callable[[int, Iterator[pa.Buffer]], Iterable[pa.Table]],
    *order: str,
) -> DataFrame:
    """Stream each address's payloads to `handler`, sorted by `order` and unbuffered, and return its responses."""

    def dispatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(batch["address"].to_pylist(), batch["parcel"])
        )
        for address, group in groupby(rows, itemgetter(0)):
            for response in handler(
                address,
                (payload.as_buffer() for _, payload in group if payload.is_valid),
            ):
                yield from response.to_batches()

    return (
        messages.repartitionById(num_partitions, "address")
        .sortWithinPartitions("address", *order)
        .mapInArrow(dispatch, MESSAGE_SCHEMA)
    )


def group_by_address(addresses: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct address with the indices where it occurs, in ascending order."""
    order = np.argsort(addresses, kind="stable")
    groups = (
        np.split(order, np.flatnonzero(np.diff(addresses[order])) + 1)
        if len(order)
        else []
    )
    return ((int(addresses[indices[0]]), indices) for indices in groups)
