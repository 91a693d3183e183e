"""Helpers for running Python code in Spark tasks on size-limited Arrow batches."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from airtally.folders import create_work_folder

BATCH_BYTES = 2 * 1024 * 1024

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE = Path(__file__).parents[1]
_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def make_batch_udf(
    func: Callable[..., pa.Array | Iterable], return_type: str
) -> Callable[..., Column]:
    """Create a UDF from ``func``, which maps Arrow arrays to one ``return_type`` value per row.

    Batches larger than twice ``BATCH_BYTES`` are split and processed in chunks.
    """
    prepare_workers(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def run(*columns: pa.Array) -> pa.Array:
        midpoint = len(columns[0]) // 2
        if midpoint and sum(column.nbytes for column in columns) > 2 * BATCH_BYTES:
            halves = slice(midpoint), slice(midpoint, None)
            return pa.concat_arrays(
                [run(*(column[half] for column in columns)) for half in halves]
            )
        values = func(*columns)
        return values if isinstance(values, pa.Array) else pa.array(values, arrow_type)

    # Mark as nondeterministic, or Spark re-evaluates it in every filter and expression using it.
    return F.arrow_udf(run, spark_type).asNondeterministic()


def make_row_udf(
    func: Callable[..., object], return_type: str
) -> Callable[..., Column]:
    """Create a UDF with :func:`make_batch_udf` that calls ``func`` on each row's Python values."""
    return make_batch_udf(
        lambda *columns: list(map(func, *(column.to_pylist() for column in columns))),
        return_type,
    )


def map_rows(
    df: DataFrame, transform: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows as tuples through ``transform``, yielding rows of ``schema``."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for row in transform(iter_rows(batches)):
            buffer.append(row)
            n_bytes += (
                sum(
                    len(value) if isinstance(value, str | bytes) else 8 for value in row
                )
                + 8
            )
            if n_bytes >= BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), arrow_schema)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), arrow_schema)

    return df.mapInArrow(run, schema)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors once, and set the Arrow batch size limit if it is unset.

    A batch includes the row that reaches the limit, so long texts are never truncated.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(BATCH_BYTES))
    sc = spark.sparkContext
    if sc in _prepared_contexts or not _PACKAGE.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for module_path in sorted(_PACKAGE.rglob("*.py")):
            archive.write(module_path, module_path.relative_to(_PACKAGE.parent))
    folder = create_work_folder(spark, "code")
    zip_path = folder / f"{folder.name}.zip"
    zip_path.write_bytes(zip_buffer.getvalue())
    sc.addPyFile(zip_path.uri())
    _prepared_contexts.add(sc)
