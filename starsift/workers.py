"""Helpers for running Python on executors over size-bounded chunks of Arrow batches."""

import ctypes
import itertools
import sys
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from starsift.shipping import ship_package

# Intermediate arrays are many times larger than their input, so split batches to about this size.
CHUNK_BYTES = 1 << 20
_OUTPUT_ROWS = 4096
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_VECTORED_SETTING = "parquet.hadoop.vectored.io.enabled"

Batches = Iterator[pa.RecordBatch]


def pieces[Data: (pa.Array, pa.RecordBatch)](
    data: Data, max_bytes: int = CHUNK_BYTES
) -> Iterator[Data]:
    """Yield consecutive slices of at most ``max_bytes``; a single row may exceed the limit."""
    if len(data) > 1 and data.nbytes > max_bytes:
        yield from pieces(data.slice(0, len(data) // 2), max_bytes)
        yield from pieces(data.slice(len(data) // 2), max_bytes)
    elif len(data):
        yield data


def make_arrow_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array | list], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF from ``func``, which must return one value per element of a chunk."""
    _prepare_workers(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_in_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_freed_memory()
        for chunk in itertools.chain.from_iterable(map(pieces, batches)):
            yield pa.array(func(chunk), arrow_type)
        release_freed_memory()

    # Spark re-evaluates a deterministic UDF in every filter and projection that uses its result.
    return F.arrow_udf(apply_in_chunks, return_type).asNondeterministic()


def map_chunks(
    df: DataFrame, func: Callable[[Batches], Iterable[Iterable]], schema: str
) -> DataFrame:
    """Stream each partition's chunks through ``func``, which yields sequences of columns."""
    _prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        release_freed_memory()
        for columns in func(itertools.chain.from_iterable(map(pieces, batches))):
            arrays = map(pa.array, columns, arrow_schema.types)
            yield pa.RecordBatch.from_arrays(list(arrays), schema=arrow_schema)
        release_freed_memory()

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame,
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
    batch_rows: int = _OUTPUT_ROWS,
) -> DataFrame:
    """Stream each partition's rows through ``func``, which yields any number of rows."""

    def process_rows(batches: Batches) -> Iterator[Iterable]:
        batch_columns = (
            [column.to_pylist() for column in batch.columns] for batch in batches
        )
        rows = itertools.chain.from_iterable(
            zip(*columns, strict=True) for columns in batch_columns
        )
        for output_rows in itertools.batched(func(rows), batch_rows):
            yield zip(*output_rows, strict=True)

    return map_chunks(df, process_rows, schema)


def release_freed_memory() -> None:
    """Release this process's unused allocator memory to the operating system.

    Spark reuses Python workers across tasks, and their allocators would otherwise retain each
    task's memory. Tasks also call this on startup, since earlier broadcasts are only dropped then.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(ctypes.c_size_t(0))


def _prepare_workers(spark: SparkSession) -> None:
    """Ship the package and limit executor off-heap usage to leave memory for Python workers.

    By default, an Arrow batch can reach 64 MB and the executor holds several copies off-heap.
    Vectored Parquet reads also retain a buffer the size of a column chunk per reader thread.
    The settings are not restored, because Spark reads them only when a lazy result is evaluated.
    User-configured values are left unchanged.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, CHUNK_BYTES)
    if spark.conf.get(_VECTORED_SETTING, None) is None:
        hadoop_value = spark._jsc.hadoopConfiguration().get(_VECTORED_SETTING, "false")
        spark.conf.set(_VECTORED_SETTING, hadoop_value)
