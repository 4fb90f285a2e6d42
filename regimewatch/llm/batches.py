"""Arrow UDF helpers that batch texts by byte size, so that memory usage does not grow with the row count."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from regimewatch.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

BATCH_BYTES = 2**20

Kernel = Callable[[list[bytes]], Sequence]


def map_texts(
    text: Column,
    make_kernel: Callable[[], Kernel],
    return_ddl: str,
    batch_bytes: int = BATCH_BYTES,
) -> Column:
    """Map each text to a ``return_ddl`` value. The kernel is created once per task and receives lists of UTF-8 bytes."""
    result_type = DataType.fromDDL(return_ddl)
    arrow_type = to_arrow_type(result_type)

    def apply_kernel(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = make_kernel()
        for array in arrays:
            for texts in batch_by_bytes(iter_texts(array), batch_bytes):
                yield pa.array(kernel(texts), arrow_type)

    return arrow_udf(apply_kernel, result_type)(text.cast("binary"))


def iter_texts(array: pa.Array) -> Iterator[bytes]:
    """Iterate over the values of a binary array, replacing nulls with empty bytes."""
    return (value.as_py() or b"" for value in array)


def batch_by_bytes[Item](
    items: Iterable[Item], max_bytes: int, size_fn: Callable[[Item], int] = len
) -> Iterator[list[Item]]:
    """Group consecutive items into batches of at most ``max_bytes`` bytes. An oversized item gets its own batch."""
    batch, current_bytes = [], 0
    for item in items:
        if batch and current_bytes + size_fn(item) > max_bytes:
            yield batch
            batch, current_bytes = [], 0
        batch.append(item)
        current_bytes += size_fn(item)
    if batch:
        yield batch
