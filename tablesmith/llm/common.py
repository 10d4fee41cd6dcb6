"""Helpers shared by the text operators: reading Arrow text columns as bytes, and block counts."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of a string column; nulls become empty."""
    return [x or b"" for x in column.cast(pa.large_binary()).to_pylist()]


def lower_words(text: bytes) -> list[bytes]:
    """Words separated by ASCII white space, with A-Z in lower case and everything else as it is."""
    return text.lower().split()


def chunks_by_bytes(texts: list[bytes] | list[str], most: int) -> Iterator[tuple[int, int]]:
    """Consecutive ranges of texts of about ``most`` characters each (one long text is a range of its own)."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def record_batch(schema: pa.Schema, columns: Iterable) -> pa.RecordBatch:
    """A batch with ``schema`` from one sequence per column."""
    return pa.RecordBatch.from_arrays(
        [c if isinstance(c, pa.Array) else pa.array(c, field.type) for c, field in zip(columns, schema, strict=True)],
        schema=schema,
    )


def crc_remainder(id_column: str, modulus: int) -> Column:
    """crc32 of the id written as text, modulo ``modulus``: a stable split that ignores row order."""
    text = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    return F.crc32(text.cast("binary")) % F.lit(modulus)


def block_count(rows: int, rows_per_block: int) -> int:
    """Number of blocks that keeps each at about ``rows_per_block`` rows."""
    return max(1, -(-rows // rows_per_block))
