"""Read and write capture files as numbered lines.

A capture is a standalone CSV file, or a ``file_id=N`` folder of part files ordered by name. A
folder's capture ID is N; a standalone file is identified by a hash of its path.
"""

import re
from collections.abc import Sequence
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_extract,
    replace,
    row_number,
    when,
    xxhash64,
)

from flowsentry.operators.ordering import before
from flowsentry.schemas import CAPTURE_LINES_SCHEMA
from flowsentry.session import create_summary_df
from flowsentry.storage.files import Files, literal_path
from flowsentry.storage.scratch import materialize

_SPLIT_KEY = ["file_path", "file_block_start"]
_CAPTURE_FOLDER_PATTERN = r"/file_id=(-?\d+)/"
_COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zst)$"
_BYTE_ORDER_MARK = "\ufeff"


def _is_bom_stripped() -> Column:
    """Check whether the reader stripped a byte-order mark (BOM) from the start of this split.

    A stripped BOM leaves three bytes of the file unaccounted for, or two with no trailing newline.
    """
    missing_bytes = col("file_size") - F.sum("bytes").over(
        Window.partitionBy("file_path")
    )
    can_detect_bom = (col("file_block_start") == 0) & ~col("file_path").rlike(
        _COMPRESSED_FILE_PATTERN
    )
    return can_detect_bom & missing_bytes.isin(2, 3)


def _file_id(fallback_id: Column) -> Column:
    folder_id = regexp_extract("file_path", _CAPTURE_FOLDER_PATTERN, 1).try_cast("long")
    return coalesce(folder_id, fallback_id)


def list_captures(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_path`` and ``file_id`` of each file under a folder, without opening it.

    Standalone files get increasing IDs in path order, above the highest folder ID.
    """
    files = spark.read.load(folder, "binaryFile", recursiveFileLookup=True)
    max_folder_id = coalesce(
        F.max(_file_id(lit(None))).over(Window.partitionBy()), lit(0)
    )
    fallback_id = max_folder_id + row_number().over(Window.orderBy("file_path"))
    return materialize(
        files.select("_metadata.file_path").withColumn("file_id", _file_id(fallback_id))
    )


def read_capture_files(
    spark: SparkSession,
    paths: str | Sequence[str],
    scratch_dir: str | None = None,
    listing: DataFrame | None = None,
) -> DataFrame:
    """Read all capture lines under ``paths``, with ``file_id``, ``line_no`` and ``file_path``.

    If a ``listing`` from :func:`list_captures` is given, file IDs are taken from it.

    Large files are read as parallel splits. Each task numbers the lines in its own split, and
    offsets are derived from per-split line counts, so the lines themselves are never sorted. The
    lines are materialized in ``scratch_dir`` to keep their numbers stable across later actions.
    """
    raw_lines = spark.read.options(lineSep="\n", recursiveFileLookup=True).text(paths)
    metadata_columns = (f"_metadata.{name}" for name in (*_SPLIT_KEY, "file_size"))
    row_id = monotonically_increasing_id().alias("count_up")
    lines = materialize(
        raw_lines.select("value", *metadata_columns, row_id), scratch_dir
    )
    preceding_window = before(Window.partitionBy("file_id").orderBy(*_SPLIT_KEY))
    preceding_line_count = coalesce(F.sum("size").over(preceding_window), lit(0))
    splits = lines.groupBy(*_SPLIT_KEY, "file_size").agg(
        count("*").alias("size"),
        F.min("count_up").alias("first"),
        F.sum(octet_length("value") + 1).alias("bytes"),
    )
    if listing is None:
        splits = splits.withColumn("file_id", _file_id(xxhash64("file_path")))
    else:
        splits = splits.join(listing, "file_path")
    line_offset = preceding_line_count + 1 - col("first")
    splits = materialize(
        splits.withColumns({"lost_mark": _is_bom_stripped(), "shift": line_offset}),
        scratch_dir,
    )
    bom = when(col("lost_mark") & (col("count_up") == col("first")), _BYTE_ORDER_MARK)
    return lines.join(splits, _SPLIT_KEY).select(
        "file_id",
        (col("count_up") + col("shift")).alias("line_no"),
        concat_ws("", bom, "value").alias("line_text"),
        "file_path",
    )


def read_next_captures(
    spark: SparkSession, folder: str, begun_id: int | None, data_lines: int
) -> DataFrame:
    """Read capture ``begun_id``, if given, plus enough later captures to exceed ``data_lines``.

    Whole captures are read in batches that double in size, so the cost of a bounded run does not
    grow with the archive. Only file paths are collected, which Spark's file index already holds.
    """
    listing = list_captures(spark, folder)
    remaining_files = (
        listing if begun_id is None else listing.where(col("file_id") >= begun_id)
    )
    captures = iter(
        sorted(
            remaining_files.groupBy("file_id").agg(collect_list("file_path")).collect()
        )
    )
    is_new_data = (col("line_no") > 1) & ~col("file_id").eqNullSafe(begun_id)
    lines = create_summary_df(spark, [], CAPTURE_LINES_SCHEMA)
    new_line_count = 0
    batch_size = 2
    while new_line_count <= data_lines and (
        batch := list(islice(captures, batch_size))
    ):
        paths = [
            literal_path(unquote(path))
            for _, part_paths in batch
            for path in part_paths
        ]
        batch_lines = read_capture_files(spark, paths, listing=listing).drop(
            "file_path"
        )
        lines = lines.unionByName(batch_lines)
        new_line_count += batch_lines.where(is_new_data).count()
        batch_size *= 2
    return lines


def watch_capture_files(
    spark: SparkSession, folder: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream the paths of new capture files in a folder. Each capture must be moved in atomically.

    If ``batch_bytes`` is set, a backlog is split into micro-batches of up to roughly that size.
    """
    Files(spark, folder).make_folder(folder)
    options = {"maxBytesPerTrigger": batch_bytes} if batch_bytes else {}
    schema = "path string, modificationTime timestamp, length long, content binary"
    files = spark.readStream.load(
        folder, "binaryFile", schema, recursiveFileLookup=True, **options
    )
    return files.select("_metadata.file_path")


def list_new_captures(files: DataFrame) -> list[str]:
    """List the captures whose first file is in a micro-batch from :func:`watch_capture_files`.

    The batch reads these captures in full, so a size limit never separates lines from their header.
    """
    spark = files.sparkSession
    batch_paths = {unquote(path) for (path,) in files.collect()}
    folder_matches = {
        path: re.match(f".*?{_CAPTURE_FOLDER_PATTERN}", path) for path in batch_paths
    }
    folders = {match[0] for match in folder_matches.values() if match}
    new_folders = (
        folder
        for folder in folders
        if Files(spark, folder).first_file(folder) in batch_paths
    )
    standalone_files = (path for path, match in folder_matches.items() if not match)
    return sorted(map(literal_path, (*new_folders, *standalone_files)))


def write_capture_files(lines: DataFrame, folder: str, *partition_by: str) -> None:
    """Write lines to a new folder as captures, writing large ones as part files in parallel."""
    partition_columns = [*partition_by, "file_id"]
    line_text = replace(coalesce("line_text", lit("")), lit("\n"))
    (
        lines.repartitionByRange("file_id", "line_no")
        .sortWithinPartitions(*partition_columns, "line_no")
        .select(*partition_columns, line_text)
        .write.partitionBy(*partition_columns)
        .text(folder)
    )
