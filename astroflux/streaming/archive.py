"""Raw line archives: landing-folder streams to text files or to keyed cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from astroflux.schemas import CELL_FAMILY
from astroflux.streaming.control import DEFAULT_TRIGGER, write_batch

# Qualifier of every cell written by the raw keyed archive.
RAW_QUALIFIER = "payload"


def line_stream(
    spark: SparkSession, path: str, max_files: int | None = None, recursive: bool = False, max_bytes: int | None = None
) -> DataFrame:
    """Text files dropped in ``path`` as a stream of lines (column ``value``).

    Blank lines are kept as empty strings; a trailing CR/LF is not part of a
    line.  Each file is read once, tracked by the consuming query's checkpoint;
    a trigger takes at most ``max_files`` files or, whatever their number,
    about ``max_bytes``, so that many small files make few batches.
    """
    reader = spark.readStream.option("recursiveFileLookup", str(recursive).lower())
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.text(path)


def raw_file_archive(
    lines: DataFrame,
    path: str,
    checkpoint: str,
    max_records: int | None = None,
    line_col: str = "value",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Append unparsed lines as text files under ``path``.

    The file sink commits each batch to its metadata log, so readers of
    ``path`` never see the files of an unfinished batch, and a restart from the
    checkpoint neither loses nor repeats lines.  ``path`` belongs to one
    checkpoint: starting afresh means a new checkpoint and a new ``path``.
    """
    writer = (
        lines.select(F.col(line_col).alias("value"))
        .writeStream.format("text")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
    )
    if max_records:
        writer = writer.option("maxRecordsPerFile", max_records)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def keyed_cells(lines: DataFrame, row_key, family: str = CELL_FAMILY, qualifier: str = RAW_QUALIFIER, line_col: str = "value") -> DataFrame:
    """Each line as one cell under ``row_key`` (a column expression)."""
    return lines.select(
        row_key.cast("string").alias("row_key"),
        F.lit(family).alias("family"),
        F.lit(qualifier).alias("qualifier"),
        F.col(line_col).alias("value"),
    )


def raw_keyed_archive(
    lines: DataFrame,
    table_path: str,
    checkpoint: str,
    family: str = CELL_FAMILY,
    qualifier: str = RAW_QUALIFIER,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Store each line of a line stream as one cell under a generated row key.

    Lines carry no position, so keys are made per micro-batch: the batch id and
    a row id unique within the batch.  Each batch writes its own folder and a
    replayed batch replaces it, so identical lines get distinct keys and a
    restart neither loses nor duplicates cells.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        key = F.concat_ws("-", F.lit(str(batch_id)), F.monotonically_increasing_id().cast("string"))
        write_batch(keyed_cells(batch, key, family, qualifier), table_path, batch_id)

    return (
        lines.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )


def stream_preview(records: DataFrame, n: int = 10, trigger: dict | None = None, checkpoint: str | None = None) -> StreamingQuery:
    """Print the first ``n`` records of each micro-batch (a live check)."""
    writer = records.writeStream.format("console").option("numRows", n).option("truncate", "false")
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or DEFAULT_TRIGGER)).start()


def preview_batches(
    records: DataFrame, n: int, path: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Print the first ``n`` records of each micro-batch and keep them under ``path``."""

    def show(batch: DataFrame, batch_id: int) -> None:
        head = batch.limit(n)
        write_batch(head, path, batch_id)
        head.show(n, truncate=False)

    return (
        records.writeStream.foreachBatch(show)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or DEFAULT_TRIGGER))
        .start()
    )
