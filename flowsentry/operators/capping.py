"""Limit the captures to their first N data lines, ordered by file and line number.

Lines are counted per block and only those counts are sorted. Text is read and lines are numbered
only for blocks within the limit.
"""

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    lit,
    row_number,
    shiftright,
    when,
)

from flowsentry.operators.captures import line_block
from flowsentry.operators.ordering import running_totals
from flowsentry.storage.scratch import materialize

_BLOCK_KEY_COLUMNS = ["file_id", "block"]
_LINE_COLUMNS = ["file_id", "line_no", "line_text"]

# To scale to many files, block counts are summed in groups of 2 ** 10 file ids.
_FILE_GROUP_BITS = 10


class LineCap:
    """Select the first ``limit`` data lines of ``lines``. Headers do not count towards the limit."""

    def __init__(self, lines: DataFrame, limit: int):
        self._lines = lines.withColumn("block", line_block())
        self._blocks = _count_blocks(self._lines)
        self._limit = limit

    def selected(self) -> DataFrame:
        """Return the data lines within the limit, with a 1-based ``running_no``."""
        return self._up_to(self._limit)

    def first_left_out(self) -> Row | None:
        """Return the ``file_id`` and ``line_no`` of the first data line past the limit, if any."""
        overflow_lines = self._up_to(self._limit + 1).where(
            col("running_no") > self._limit
        )
        return overflow_lines.select("file_id", "line_no").first()

    def _up_to(self, limit: int) -> DataFrame:
        selected_blocks = self._blocks.where(col("lines_before") < limit)
        (last_file_id,) = selected_blocks.agg(F.max("file_id")).first()
        row_in_block = row_number().over(
            Window.partitionBy(*_BLOCK_KEY_COLUMNS).orderBy("line_no")
        )
        return (
            self._lines.where(col("file_id") <= lit(last_file_id))
            .join(selected_blocks, _BLOCK_KEY_COLUMNS)
            .where(_is_data_line())
            .select(
                *_LINE_COLUMNS, (col("lines_before") + row_in_block).alias("running_no")
            )
            .where(col("running_no") <= limit)
        )

    def with_headers(self) -> DataFrame:
        """Return the selected lines and all headers, ready for ingestion."""
        headers = self._lines.join(self._blocks, _BLOCK_KEY_COLUMNS).where(
            ~_is_data_line()
        )
        return headers.select(_LINE_COLUMNS).union(
            self.selected().select(_LINE_COLUMNS)
        )

    def progress(self, selected: DataFrame) -> DataFrame:
        """Report each file's line counts and resume position, given the stored ``selected`` lines."""
        last_line = (
            selected.select("file_id", "line_no").orderBy(desc("running_no")).first()
        )
        is_selected = lit(False)
        if last_line is not None:
            in_last_file = (col("file_id") == last_line.file_id) & (
                col("line_no") <= last_line.line_no
            )
            is_selected = (col("file_id") < last_line.file_id) | in_last_file
        return (
            self._lines.join(self._blocks, _BLOCK_KEY_COLUMNS)
            .groupBy("file_id")
            .agg(
                count_if(_is_data_line()).alias("data_lines"),
                F.min("lines_before").alias("lines_before"),
                count_if(_is_data_line() & is_selected).alias("selected"),
                F.min(when(_is_data_line() & ~is_selected, col("line_no"))).alias(
                    "resume_line_no"
                ),
            )
        )


def select_lines_from(lines: DataFrame, file_id: int, line_no: int) -> DataFrame:
    """Return all lines from the given position onwards, plus the starting file's header."""
    in_file = col("file_id") == file_id
    line_no_col = col("line_no")
    (header_line_no,) = lines.where(in_file).agg(F.min(line_no_col)).first()
    is_remaining_or_header = in_file & (
        (line_no_col >= line_no) | (line_no_col == lit(header_line_no))
    )
    return lines.where((col("file_id") > file_id) | is_remaining_or_header)


def _is_data_line() -> Column:
    return col("line_no") > col("header_line_no")


def _count_blocks(lines: DataFrame) -> DataFrame:
    """Return, per block, its file's ``header_line_no`` and the number of preceding data lines."""
    contains_header = col("first") == col("header_line_no")
    counts = (
        lines.groupBy(*_BLOCK_KEY_COLUMNS)
        .agg(count("*").alias("size"), F.min("line_no").alias("first"))
        .withColumn(
            "header_line_no", F.min("first").over(Window.partitionBy("file_id"))
        )
        .withColumn("size", col("size") - contains_header.cast("long"))
    )
    cumulative_counts = running_totals(
        materialize(counts),
        keys=[],
        block=shiftright("file_id", _FILE_GROUP_BITS),
        order=_BLOCK_KEY_COLUMNS,
        totals={"so_far": col("size")},
    )
    lines_before = (col("so_far") - col("size")).alias("lines_before")
    return materialize(
        cumulative_counts.select(*_BLOCK_KEY_COLUMNS, "header_line_no", lines_before)
    )
