"""Utilities for broadcasting models that contain large arrays."""

import pickle
from contextlib import AbstractContextManager
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from skytally.session import temporary_settings

BATCH_BYTES = 4 * 2**20


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits Arrow batches to about ``BATCH_BYTES``, leaving memory for a model.

    Spark's default batches reach 64 MB, and a task holds several off-heap copies of each.
    """
    return temporary_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    )


class _CompressedBuffer:
    """A buffer that is compressed when pickled and decompressed to plain bytes when unpickled."""

    def __init__(self, buffer: pickle.PickleBuffer):
        self.data = buffer.raw()

    def __reduce__(self) -> tuple:
        return pa.decompress, (
            pa.compress(self.data, "zstd", asbytes=True),
            self.data.nbytes,
            "zstd",
            True,
        )


class Shared:
    """A broadcast value serialized with its class definitions. Arrays are sent compressed and held once per worker.

    Call the instance to get the read-only value. When used as a context manager, it destroys the broadcasts on exit.
    """

    def __init__(self, spark: SparkSession, value: Any):
        buffers = []
        self._pickled = cloudpickle.dumps(
            value, protocol=5, buffer_callback=buffers.append
        )
        # Broadcast each array separately and decompress the largest first, so compressed copies never accumulate.
        largest_first = sorted(
            enumerate(map(_CompressedBuffer, buffers)),
            key=lambda pair: -pair[1].data.nbytes,
        )
        self._buffers = {
            index: spark.sparkContext.broadcast(buffer)
            for index, buffer in largest_first
        }

    def __call__(self) -> Any:
        # Workers are reused, so Arrow's pool would otherwise retain memory freed by earlier tasks alongside the model.
        pa.default_memory_pool().release_unused()
        buffers = {index: broadcast.value for index, broadcast in self._buffers.items()}
        return pickle.loads(
            self._pickled, buffers=[buffers[index] for index in sorted(buffers)]
        )

    def __enter__(self) -> "Shared":
        return self

    def __exit__(self, *_: object) -> None:
        for broadcast in self._buffers.values():
            broadcast.destroy()
