"""Pack input columns into a struct to avoid name collisions, and stream rows through Python."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import batched, chain, groupby, starmap

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.operators.frames import to_select_exprs

# Composite key that distinguishes documents with null or duplicate ids. Struct fields are null-safe in joins.
DOCUMENT_KEY = "named_struct('doc_id', doc_id, 'text_hash', xxhash64(text))"

_ROW_BATCH_SIZE = 128


def pack_row(df: DataFrame, *drop_cols: str, **expressions: str) -> DataFrame:
    """Pack all columns except ``drop_cols`` into a ``row`` struct and select ``expressions`` alongside it."""
    packed_cols = (name for name in df.columns if name.lower() not in drop_cols)
    fields = ", ".join("`" + name.replace("`", "``") + "`" for name in packed_cols)
    return df.selectExpr(f"struct({fields}) AS row", *to_select_exprs(expressions))


def unpack(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Expand the ``row`` struct created by :func:`pack_row` and append ``extra_cols``."""
    return df.select("row.*", *extra_cols)


def iter_row_dicts(batches: Iterator[pa.RecordBatch], at_once: int) -> Iterator[dict]:
    """Yield a partition's rows as dictionaries, converting ``at_once`` rows at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, at_once):
            yield from batch.slice(start, at_once).to_pylist()


def map_groups(
    grouped: DataFrame,
    key: Sequence[str],
    func: Callable[[dict, Iterator[dict]], Iterator[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Stream each group of consecutive rows with the same ``key`` through ``func`` without buffering the group."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            iter_row_dicts(batches, _ROW_BATCH_SIZE),
            lambda row: {name: row[name] for name in key},
        )
        for row_batch in batched(
            chain.from_iterable(starmap(func, groups)), _ROW_BATCH_SIZE
        ):
            yield pa.RecordBatch.from_pylist(list(row_batch), schema)

    return grouped.mapInArrow(map_partition, from_arrow_schema(schema))
