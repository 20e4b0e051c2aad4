"""What the operators of this subpackage share: stored stages and Arrow helpers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import _parse_datatype_string

from ledgerline.session import ship_package, stored

__all__ = ["arrow_schema", "held_out", "ready", "steps", "stored", "text_bytes", "text_offsets", "trainable"]

#: Text bytes that one vectorised step looks at; longer single texts form a step of their own.
STEP_BYTES = 1 << 20


def ready(spark: SparkSession) -> SparkSession:
    """Make this package importable on every executor; call before planning Python stages."""
    ship_package(spark)
    return spark


def steps(batches: Iterator[pa.RecordBatch], text: str = "text",
          most: int = STEP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each part holds about ``most`` bytes of text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_offsets(batch.column(text))[1:]
        at = 0
        while at < batch.num_rows:
            before = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(at, to - at)
            at = to


def text_offsets(column: pa.Array) -> np.ndarray:
    """Where each text starts in the joined UTF-8 bytes, and their end; a null has no bytes."""
    lengths = pa.compute.binary_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column as one byte array, with the offsets of each."""
    joined = b"".join(x for x in column.cast(pa.large_binary()).to_pylist() if x)
    return np.frombuffer(joined, np.uint8), text_offsets(column)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a fifth of all ids, by their checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def trainable(doc_id: str = "doc_id") -> Column:
    """Whether a document may be learned from; never true of a missing id."""
    return F.col(doc_id).isNotNull() & ~held_out(doc_id)


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow schema of a schema string."""
    return to_arrow_schema(_parse_datatype_string(schema))
