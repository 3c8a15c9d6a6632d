"""Arrow batch helpers. Chunking makes task memory scale with the longest text rather than the partition size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.llm.arrays import lengths_to_offsets, slice_by_size, find_runs

CHUNK_BYTES = 1 << 18

Kernel = Callable[[pa.Array], pa.Array]


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of about ``chunk_bytes`` bytes each, without splitting any text. Texts must be non-null."""
    return slice_by_size(pc.binary_length(texts).to_numpy() + 1, chunk_bytes)


def map_texts(
    texts: Column,
    kernel_factory: Callable[[], Kernel],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Map each text to a value. Each task calls ``kernel_factory`` once and applies the kernel to every chunk."""

    @F.arrow_udf(return_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = kernel_factory()
        for batch in filter(len, batches):
            yield pa.concat_arrays(
                [kernel(batch[chunk]) for chunk in chunk_slices(batch, chunk_bytes)]
            )

    return apply_kernel(texts)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from equal-length columns."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def list_array(lengths: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Group consecutive values into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def lookup_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or -1 if it is missing. Neither array may contain duplicates."""
    # Build the hash table from the input words. Hashing the much larger vocabulary would take several times its size.
    word_indices = pc.index_in(vocabulary, value_set=words)
    vocab_indices = np.full(len(words), -1)
    vocab_indices[word_indices.drop_null().to_numpy()] = np.flatnonzero(
        word_indices.is_valid().to_numpy(zero_copy_only=False)
    )
    return vocab_indices


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch so that no ``key`` group is split. Equal keys must be adjacent, and callers must bound group sizes."""
    pending = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = find_runs(batch[key].to_numpy())[0][-1]
        pending = [batch[last_group_start:]]
        if last_group_start:
            yield batch[:last_group_start]
    yield from pending
