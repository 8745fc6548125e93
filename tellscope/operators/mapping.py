"""Apply a Python function to rows that contain whole files."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

# Results can be far larger than their inputs, so they are emitted in small batches.
_ROWS_PER_BATCH = 64

# A batch of this size fits in the CPU cache and the task's socket buffer, so the JVM can process
# it while the next one is being built.
_BYTES_PER_BATCH = 1 << 19


def map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[dict]],
    input_columns: Sequence[str],
    output_ddl: str,
) -> DataFrame:
    """Call `func` on each row's `input_columns`; it yields dicts with the schema `output_ddl`.

    Rows are transferred in Arrow batches. Each output row also keeps the non-binary columns of its
    input row. Fields missing from a dict are null.
    """
    passthrough_fields = [
        field for field in df.schema if not isinstance(field.dataType, BinaryType)
    ]
    passthrough_columns = [field.name for field in passthrough_fields]
    result_schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(result_schema)
    binary_columns = [
        field.name for field in result_schema if isinstance(field.dataType, BinaryType)
    ]

    def process_batches(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
                chunk = batch.slice(start, _ROWS_PER_BATCH)
                inputs = zip(*(chunk[name].to_pylist() for name in input_columns))
                indexed_rows = (
                    (i, row) for i, values in enumerate(inputs) for row in func(*values)
                )
                for output_batch in _iter_batches(indexed_rows, binary_columns):
                    input_indices, results = map(list, zip(*output_batch))
                    passthrough = chunk.select(passthrough_columns).take(input_indices)
                    computed = pa.RecordBatch.from_pylist(results, arrow_schema)
                    yield pa.record_batch(
                        passthrough.columns + computed.columns,
                        passthrough_columns + computed.column_names,
                    )

    return df.mapInArrow(
        process_batches, StructType(passthrough_fields + result_schema.fields)
    )


def _iter_batches(
    indexed_rows: Iterable[tuple[int, dict]], binary_columns: Sequence[str]
) -> Iterator[list]:
    batch, size_bytes = [], 0
    for i, row in indexed_rows:
        batch.append((i, row))
        size_bytes += sum(len(row.get(name) or b"") for name in binary_columns)
        if size_bytes >= _BYTES_PER_BATCH:
            yield batch
            batch, size_bytes = [], 0
    if batch:
        yield batch
