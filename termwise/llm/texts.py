"""Process text with NumPy inside Spark tasks, in size-bounded slices of UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit

from termwise.session import set_defaults
from termwise.tasks import ship_library

SLICE_BYTES = 1 << 20
# Applied only if unset in the session. Several copies of each batch are held off-heap.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


@dataclass(frozen=True)
class TextBatch:
    """Byte strings in a contiguous buffer: text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        data = self.data.tobytes()
        return (data[start:end] for start, end in pairwise(self.offsets.tolist()))

    def to_arrow(self) -> pa.LargeBinaryArray:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def translated(self, table: bytes) -> np.ndarray:
        """Return the bytes mapped through a 256-entry lookup table."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def words(self, separators: bytes) -> EncodedWords:
        """Split on separator bytes into dictionary-encoded words, lowercasing ASCII letters."""
        in_word = self.translated(
            bytes(byte not in separators for byte in range(256))
        ).view(bool)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        word_bytes = self.data.tobytes().translate(
            bytes(range(256)).lower(), separators
        )
        words = TextBatch(
            np.frombuffer(word_bytes, np.uint8), lengths_to_offsets(ends - starts)
        )
        encoded = words.to_arrow().dictionary_encode()
        offsets = np.searchsorted(starts, self.offsets)
        return EncodedWords(
            encoded.dictionary, encoded.indices.to_numpy(), starts, ends, offsets
        )


@dataclass(frozen=True)
class EncodedWords:
    """Dictionary-encoded words, with their byte ranges and the index of each text's first word."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_runs(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand run lengths into each element's run index and position within that run."""
    run_ids = np.repeat(np.arange(len(lengths)), lengths)
    return run_ids, np.arange(len(run_ids)) - lengths_to_offsets(lengths)[run_ids]


def iter_bounded_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of runs totalling at most `limit` elements; a longer run gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def encode_utf8(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(column.cast("binary"), lit(b""))


def map_texts(
    text: Column | str,
    batch_fn: Callable[[TextBatch], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply `batch_fn` to a text column as an Arrow UDF. No other column leaves the JVM.

    Texts are never split, so task memory scales with `slice_bytes` or the longest text.
    """
    spark = SparkSession.active()
    ship_library(spark)
    set_defaults(spark, BATCH_SETTINGS)

    def map_slices(column: pa.Array) -> pa.Array:
        slices = iter_bounded_slices(TextBatch.of(column).offsets, slice_bytes)
        values = pa.concat_arrays(
            [batch_fn(TextBatch.of(column[rows])) for rows in slices]
        )
        # Workers are reused across tasks and would otherwise retain peak memory while idle.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        return values

    return arrow_udf(map_slices, return_type)(encode_utf8(text))
