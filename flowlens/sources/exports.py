"""Raw tab-separated flow export files as export lines.

Export files land as plain text; each file becomes one export. Spark splits
large files across tasks. Every piece of a file is numbered where it was read
and then shifted by the lines of the pieces before it, so one huge file is
numbered by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flowlens.functions.sizing import broadcast_if_bounded
from flowlens.session import shared_dir


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of every text file under ``path`` as (export_id, line_no, line, export_file).

    ``export_id`` is a stable 64-bit hash of the file path; ``line_no`` is the
    1-based position of the line in its file. Line feeds end lines; a
    carriage return before one stays part of the line, as the parser expects.
    The lines are kept in the shared folder, so that both steps see the same pieces.
    """
    shared_dir(spark)
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("value").alias("line"), F.input_file_name().alias("export_file"), F.input_file_block_start().alias("_piece"),
        F.monotonically_increasing_id().alias("_pos")).checkpoint()
    pieces = lines.groupBy("export_file", "_piece").agg(F.min("_pos").alias("_first"), F.count("*").alias("_lines"))
    before = F.sum("_lines").over(Window.partitionBy("export_file").orderBy("_piece")) - F.col("_lines")
    shifts = broadcast_if_bounded(pieces.select("export_file", "_piece", (before - F.col("_first") + 1).alias("_shift")))
    return lines.join(shifts, ["export_file", "_piece"]).select(
        F.xxhash64("export_file").alias("export_id"), (F.col("_pos") + F.col("_shift")).cast("int").alias("line_no"), "line", "export_file")
