"""Helpers for vectorised processing of a text column, in batches of a few megabytes of whole texts."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from regionfeed.operators.relational import with_column_evaluated_once

SLICE_BYTES = 1 << 21
WHITE_SPACE = b" \t\n\v\f\r"
SPAN_SCHEMA = "struct<first_word: long, end_word: long, start: long, end: long>"

_IDENTITY_TABLE = bytes(range(256))
_LOWERCASE_TABLE = _IDENTITY_TABLE.lower()


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def iter_text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``; a larger text gets its own slice."""
    # Add a fixed per-row overhead so that slices of empty texts are also bounded.
    cumulative_bytes = np.cumsum(
        pc.binary_length(texts).to_numpy().astype(np.int64) + 64
    )
    start = 0
    while start < len(texts):
        limit = (cumulative_bytes[start - 1] if start else 0) + max_bytes
        end = max(
            start + 1, int(np.searchsorted(cumulative_bytes, limit, side="right"))
        )
        yield slice(start, end)
        start = end


def apply_text_udf(
    func: Callable[..., Mapping],
    schema_ddl: str,
    *columns: Column,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to slices of ``columns`` and return a struct column of type ``schema_ddl``.

    The first column is the text and must not contain nulls. ``func`` receives Arrow arrays and
    maps each field name to a sequence. Only ``columns`` are serialised to the Python worker.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def to_struct_array(result: Mapping) -> pa.Array:
        arrays = [pa.array(result[field.name], field.type) for field in arrow_fields]
        return pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    def apply(*arrays: pa.Array) -> pa.Array:
        batches = (
            [array[rows] for array in arrays]
            for rows in iter_text_slices(arrays[0], max_bytes)
        )
        return pa.concat_arrays([to_struct_array(func(*batch)) for batch in batches])

    return F.arrow_udf(apply, schema)(*columns)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate an expensive struct once and flatten it, replacing columns with the same names."""
    temp_col = f"_{uuid.uuid4().hex}"
    struct_df = with_column_evaluated_once(df, temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove ``spans``, sorted and disjoint ``start`` to ``end`` byte ranges, from ``text``."""
    data = text.cast("binary")
    starts = F.concat(F.array(F.lit(0)), spans["end"])
    ends = F.concat(spans["start"], F.array(F.octet_length(data)))
    segments = F.zip_with(
        starts, ends, lambda a, b: F.substr(data, a + 1, b - a).cast("string")
    )
    return F.when(F.size(spans) > 0, F.concat_ws("", segments)).otherwise(text)


def unpack_strings(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated string bytes and their start offsets, ending with the total length."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return data[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0]


def pack_strings(data, offsets: np.ndarray) -> pa.Array:
    """Build a binary array without copying ``data``. Inverse of :func:`unpack_strings`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_single_row_batch(**values) -> pa.RecordBatch:
    """Build a single-row batch, converting NumPy and Arrow arrays to list values."""

    def to_column(value) -> pa.Array:
        if isinstance(value, (np.ndarray, pa.Array)):
            return pa.ListArray.from_arrays([0, len(value)], value)
        return pa.array([value])

    return pa.record_batch({name: to_column(value) for name, value in values.items()})


def iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(batch.num_rows))


def binary_to_numpy(column: pa.Array, dtype: str) -> np.ndarray:
    """Return a zero-copy NumPy view of the binary value in a single-row column."""
    return np.frombuffer(column[0].as_buffer(), dtype)


def byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes of ``data`` that are in ``byte_set``."""
    return np.frombuffer(
        data.translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Return a 64-bit hash for each n-gram of ``n`` consecutive word hashes."""
    n_ngrams = max(len(hashes) - n + 1, 0)
    combined = np.full(n_ngrams, n, np.uint64)
    for offset in range(n):
        combined = combined * 0x9E3779B97F4A7C15 + hashes[offset : offset + n_ngrams]
    return mix64(combined)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed across the batch. Byte offsets refer to ``data``."""

    data: bytes
    text_offsets: np.ndarray
    first_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    ids: np.ndarray
    vocabulary: pa.Array

    @classmethod
    def of(
        cls, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = True
    ) -> "Words":
        """Split ``texts`` on the ASCII bytes in ``separators``. ``lower`` only lowercases A-Z."""
        data, offsets = unpack_strings(texts)
        is_word_byte = ~byte_mask(data, separators)
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        is_continuation[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
        ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
        word_bytes = data.translate(
            _LOWERCASE_TABLE if lower else _IDENTITY_TABLE, separators
        )
        encoded = pack_strings(
            word_bytes, lengths_to_offsets(ends - starts)
        ).dictionary_encode()
        first_word = np.searchsorted(starts, offsets)
        ids = encoded.indices.to_numpy()
        return cls(data, offsets, first_word, starts, ends, ids, encoded.dictionary)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.first_word)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across tasks."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64)[
            self.ids
        ]
