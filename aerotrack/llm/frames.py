"""DataFrame plumbing shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StructField, StructType

from aerotrack.llm.words import SLICE_BYTES, slices
from aerotrack.session import fresh_dir


def learning_fold(key: Column, folds: int, held_out: int) -> Column:
    """True for rows set aside from learning: crc32 of the key as text, modulo ``folds``.

    Rows without a key are set aside too.
    """
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == held_out, F.lit(True))


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write rows as a Parquet table in the shared folder and read them from there.

    Takes a fraction of a checkpoint's disk for long, narrow tables.
    """
    folder = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def with_text_columns(
    docs: DataFrame,
    text: str,
    added: Sequence[StructField],
    compute: Callable[..., Sequence[pa.Array]],
    also: Sequence[str] = (),
    size: int = SLICE_BYTES,
) -> DataFrame:
    """Append columns computed from a text column, about ``size`` bytes of text at a time.

    ``compute`` gets the texts and the columns named in ``also``. All other columns pass through; one that has the name of an added column is replaced.
    """
    names = [f.name for f in added]
    docs = docs.drop(*(n for n in names if n != text))
    kept = [f for f in docs.schema.fields if f.name not in names]

    def run(batches):
        for batch in slices(batches, text, size):
            columns = [batch.column(f.name) for f in kept]
            columns += [pa.array(c) for c in compute(batch.column(text), *(batch.column(c) for c in also))]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in kept] + names)

    return docs.mapInArrow(run, StructType([*kept, *added]))


def whole_groups(batches, key: str):
    """Batches of sorted rows, cut so that no group is split."""
    held = None
    for batch in batches:
        if not len(batch):
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([held, table]) if held is not None else table
        keys = table.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1]))
        if cut:
            yield table.slice(0, cut).combine_chunks()
        held = table.slice(cut)
    if held is not None:
        yield held.combine_chunks()
