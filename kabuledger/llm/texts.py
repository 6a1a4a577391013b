"""Helpers shared by the corpus operators: Arrow passes over texts and tables kept between steps."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kabuledger.plans.session import scratch_folder

#: What separates words: ASCII white space only, which is also what ``bytes.split()`` takes.
WORD = r"[^\x20\x09-\x0D]+"

#: Bytes of text handed to Python code at a time, so that a task's memory does not follow its rows.
BYTES_AT_ONCE = 1 << 20


def stored(df: DataFrame, purpose: str, **options: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder, with these writer options, and read it back.

    Later steps start from the files, so a lost executor costs no earlier work.
    """
    path = scratch_folder(df.sparkSession, purpose)
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that tasks read and write themselves, and the folder's path there."""
    return fs.FileSystem.from_uri(re.sub(r"^(file:)?/+", "file:///", folder))


def dictionary(data: np.ndarray, offsets: np.ndarray) -> pa.DictionaryArray:
    """Words that lie in ``data`` one behind the other, as a dictionary and places in it."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).dictionary_encode()


def word_table(data: np.ndarray, inside: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of some text, as a dictionary and places in it, and where each starts; ``inside`` is True for bytes of words."""
    turns = np.diff(np.concatenate([[0], inside, [0]]).astype(np.int8))
    starts, ends = np.flatnonzero(turns == 1), np.flatnonzero(turns == -1)
    return dictionary(data[inside], np.concatenate([[0], np.cumsum(ends - starts)])), starts


def slices(batch: pa.RecordBatch, column: int, size: int = BYTES_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """Runs of rows with about ``size`` bytes in the column, at least one row each."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < batch.num_rows:
        start = ends[at - 1] if at else 0
        until = max(at + 1, int(np.searchsorted(ends, start + size, "right")))
        yield batch.slice(at, until - at)
        at = until


def map_texts(
    docs: DataFrame,
    keep: Sequence[str],
    text: str,
    fields: Sequence[tuple[str, T.DataType, pa.DataType]],
    compute: Callable[..., Sequence],
    also: Sequence[str] = (),
) -> DataFrame:
    """One output row per input row: the ``keep`` columns untouched, then ``fields``.

    ``compute`` gets a list of texts as UTF-8 bytes (None for null), then a list for each column in
    ``also``, and returns one sequence of values per field. No row leaves its partition.
    """
    schema, n = T.StructType([docs.schema[c] for c in keep] + [T.StructField(n, t) for n, t, _ in fields]), len(keep)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in slices(batch, n)):
            columns = compute(*(part.column(i).to_pylist() for i in range(n, part.num_columns)))
            yield pa.RecordBatch.from_arrays(
                [part.column(i) for i in range(n)]
                + [values if isinstance(values, pa.Array) else pa.array(values, kind) for values, (_, _, kind) in zip(columns, fields, strict=True)],
                names=schema.names,
            )

    # Positional names: the same column may be kept and handed over.
    sent = [F.col(c).alias(f"_{i}") for i, c in enumerate(keep)] + [F.col(text).cast("binary").alias("_text_bytes")] + [F.col(c).alias(f"_also_{c}") for c in also]
    return docs.select(*sent).mapInArrow(run, schema)
