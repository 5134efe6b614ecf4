"""Run plain Python over the texts of a table, a bounded slice of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

SLICE_ROWS = 512


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def map_texts(
    table: DataFrame,
    keep: list[str],
    text: str,
    schema: T.StructType,
    make: Callable[[], Callable[[str], tuple]],
) -> DataFrame:
    """One row per input row: the ``keep`` columns, then what ``make()`` returns for the text.

    ``make`` runs once in each task, so it can build tables or load models there.
    A null text is passed on as the empty text.
    """
    rows = table.select(*[table[c] for c in keep], table[text].alias("__text"))
    out = T.StructType([rows.schema[c] for c in keep] + list(schema.fields))
    fields = list(to_arrow_schema(out))[len(keep):]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in _slices(batches):
            results = [function(x or "") for x in batch.column(len(keep)).to_pylist()]
            columns = list(zip(*results)) if results else [()] * len(fields)
            arrays = [pa.array(values, field.type) for values, field in zip(columns, fields)]
            yield pa.RecordBatch.from_arrays(batch.columns[: len(keep)] + arrays, names=out.names)

    return rows.mapInArrow(run, out)


def filter_texts(table: DataFrame, text: str, make: Callable[[], Callable[[str], bool]]) -> DataFrame:
    """The rows whose text ``make()`` accepts, with all their columns."""
    index = table.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        accept = make()
        for batch in _slices(batches):
            yield batch.filter(pa.array([bool(accept(x or "")) for x in batch.column(index).to_pylist()], pa.bool_()))

    return table.mapInArrow(run, table.schema)


def rewrite_texts(table: DataFrame, text: str, make: Callable[[], Callable[[str], str]], length: str | None = None) -> DataFrame:
    """All rows and columns, with each text replaced by what ``make()`` returns for it.

    Where ``length`` names a column, it gets the new text's code points in the
    rows whose text changed. Null texts stay null.
    """
    index = table.columns.index(text)
    counted = table.columns.index(length) if length in table.columns else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rewrite = make()
        for batch in _slices(batches):
            old = batch.column(index).to_pylist()
            new = [x if x is None else rewrite(x) for x in old]
            columns = list(batch.columns)
            columns[index] = pa.array(new, columns[index].type)
            if counted is not None:
                lengths = [n if a == b else len(b) for a, b, n in zip(old, new, columns[counted].to_pylist())]
                columns[counted] = pa.array(lengths, columns[counted].type)
            yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

    return table.mapInArrow(run, table.schema)


def flat_map_texts(
    table: DataFrame,
    keep: list[str],
    text: str,
    schema: T.StructType,
    make: Callable[[], Callable[[str], list[tuple]]],
) -> DataFrame:
    """Like :func:`map_texts`, with one row for each tuple that ``make()`` returns for a text."""
    rows = table.select(*[table[c] for c in keep], table[text].alias("__text"))
    out = T.StructType([rows.schema[c] for c in keep] + list(schema.fields))
    fields = list(to_arrow_schema(out))[len(keep):]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = make()
        for batch in _slices(batches):
            results = [function(x or "") for x in batch.column(len(keep)).to_pylist()]
            source = pa.array([i for i, found in enumerate(results) for _ in found], pa.int32())
            flat = [row for found in results for row in found]
            columns = list(zip(*flat)) if flat else [()] * len(fields)
            arrays = [pa.array(values, field.type) for values, field in zip(columns, fields)]
            yield pa.RecordBatch.from_arrays([c.take(source) for c in batch.columns[: len(keep)]] + arrays, names=out.names)

    return rows.mapInArrow(run, out)
