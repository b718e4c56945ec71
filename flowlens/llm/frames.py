"""Small helpers around DataFrames that the document operators share."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from flowlens.functions.sizing import DEFAULT_BROADCAST_ROWS, is_bounded
from flowlens.session import shared_dir

# Text handed to one Python call, so a worker's memory does not follow the size of Spark's batches.
PIECE_BYTES = 2 << 20
# Tasks that share the rows of one key in a join that is too large for a broadcast.
SHARES = 16


def read_documents(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Columns of the ``documents`` table of a data folder (all without names)."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return docs.select(*columns) if columns else docs


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path below the cluster's shared folder for a table or files of this run."""
    return f"{shared_dir(spark)}/flowlens/llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, compression: str = "snappy") -> DataFrame:
    """Write ``df`` to the shared folder and return the stored rows.

    The result has no lineage to the input, so a lost executor costs no
    recomputation and several readers cost one computation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def looked_up(rows: DataFrame, lookup: DataFrame, keys: list[str], spread: Column,
              max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``rows`` left-joined to a stored ``lookup`` with unique keys.

    A lookup of more than ``max_rows`` rows is joined in ``SHARES`` shares
    chosen by ``spread``, so that as many tasks divide the rows of a frequent key.
    """
    if is_bounded(lookup, max_rows):
        return rows.join(F.broadcast(lookup), keys, "left")
    share = free_name(rows, "share")
    copies = lookup.withColumn(share, F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    own = rows.withColumn(share, F.pmod(F.xxhash64(spread), F.lit(SHARES)).cast("int"))
    return own.join(copies, [*keys, share], "left").drop(share)


def texts_of(batch: pa.RecordBatch, column: str) -> pa.Array:
    """The texts of a batch, NULL read as empty."""
    return pc.fill_null(batch.column(batch.schema.get_field_index(column)).cast(pa.large_string()), "")


def pieces(batches: Iterable[pa.RecordBatch], column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of whole rows with about ``limit`` bytes of text; a longer text stands alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(batch.schema.get_field_index(column))), 0).to_pylist()
        start = held = 0
        for row, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < len(sizes):
            yield batch.slice(start)


def with_text_column(docs: DataFrame, name: str, kind: DataType, text: str,
                     prepare: Callable[[], Callable[[pa.RecordBatch], pa.Array]]) -> DataFrame:
    """Add a column computed in Python from batches of rows, one value per row.

    ``prepare`` runs once per task and returns the function from a batch to the
    new column. All columns of ``docs`` stay as they are.
    """
    schema = StructType([*docs.schema.fields, StructField(name, kind)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = prepare()
        for piece in pieces(batches, text):
            yield pa.RecordBatch.from_arrays([*piece.columns, compute(piece)], [*piece.schema.names, name])

    return docs.mapInArrow(run, schema)
