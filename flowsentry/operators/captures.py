"""Header parsing and line validation for CSV captures.

Column order varies between files, so each line is parsed using its own file's header, the line
with the lowest ``line_no``. Fields are split at every comma and are never quoted.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    array_remove,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    min_by,
    posexplode,
    replace,
    shiftright,
    size,
    split,
    struct,
    transform,
    when,
)

from flowsentry.functions.numbers import cell_kind
from flowsentry.operators.events import with_column_evaluated_once
from flowsentry.operators.features import clean_features
from flowsentry.operators.messages import message_columns
from flowsentry.schemas import (
    FEATURE_HEADERS,
    FEATURES,
    INT,
    RECORD_COLUMNS,
    STRING,
    schema_of,
)
from flowsentry.session import create_summary_df

# A file's layout takes about 160 bytes, so this caps the broadcast at about 30 MB.
MAX_BROADCAST_FILES = 200_000

_LINE_BLOCK_BITS = 16


class _Headers(NamedTuple):
    rows: DataFrame
    files: int


def strip_line_endings(text: Column) -> Column:
    """Remove CR and LF characters, treating null as an empty string."""
    return replace(replace(coalesce(text, lit("")), lit("\r")), lit("\n"))


def line_block() -> Column:
    """Return a line's block index within its file, used to process large files in parallel."""
    return shiftright("line_no", _LINE_BLOCK_BITS)


def _parse_headers(lines: DataFrame) -> _Headers:
    """Parse each file's header and find the required columns' 1-based ``positions`` (0 if missing).

    A first pass over line numbers alone finds the highest header line number. Pushing that bound
    down as a filter avoids reading or sorting the text of the remaining lines.
    """
    file_count, max_header_line_no = (
        lines.groupBy("file_id")
        .agg(F.min("line_no").alias("first"))
        .agg(count("*"), F.max("first"))
        .first()
    )
    header = split(strip_line_endings(min_by("line_text", "line_no")), ",")
    positions = transform(
        lit(list(RECORD_COLUMNS)),
        lambda name: array_position("header", name).cast("int"),
    )
    header_rows = (
        lines.where(col("line_no") <= lit(max_header_line_no))
        .groupBy("file_id")
        .agg(F.min("line_no").alias("header_line_no"), header.alias("header"))
        .withColumn("positions", positions)
    )
    return _Headers(header_rows, file_count)


def _select_data_lines(lines: DataFrame, max_broadcast_files: int) -> DataFrame:
    """Return the data lines, each joined with its file's ``positions`` and ``fields_needed``.

    ``fields_needed`` is null if the header lacks a required column. Layouts are broadcast if there
    are few enough files. Otherwise the block is added to the join key to avoid skew on large files.
    """
    headers = _parse_headers(lines)
    fields_needed = when(array_min("positions") > 0, array_max("positions"))
    layouts = headers.rows.drop("header").withColumn("fields_needed", fields_needed)
    if headers.files <= max_broadcast_files:
        joined = lines.join(broadcast(layouts), "file_id")
    else:
        lines_with_block = lines.withColumn("block", line_block())
        block_layouts = (
            lines_with_block.select("file_id", "block")
            .distinct()
            .join(layouts, "file_id")
        )
        joined = lines_with_block.join(block_layouts, ["file_id", "block"]).drop(
            "block"
        )
    return joined.where(col("line_no") > col("header_line_no")).drop("header_line_no")


def build_header_report(lines: DataFrame) -> DataFrame:
    """Report each required column's header position per file, and whether the file is usable."""
    other_fields = array_remove("header", col("title"))
    position = get("positions", "nth")
    return (
        _parse_headers(lines)
        .rows.select("*", posexplode(lit(list(RECORD_COLUMNS))).alias("nth", "title"))
        .select(
            "file_id",
            "title",
            when(position > 0, position - 1).alias("field_index"),
            (size("header") - size(other_fields)).alias("occurrences"),
            size("header").alias("header_fields"),
            (array_min("positions") > 0).alias("file_usable"),
        )
    )


def validate_lines(
    lines: DataFrame, max_broadcast_files: int = MAX_BROADCAST_FILES
) -> DataFrame:
    """Return the data lines with a rejection ``reason``, which is null for valid lines."""
    text = strip_line_endings(col("line_text"))
    fields_needed = col("fields_needed")
    reason = (
        when(fields_needed.isNull(), "missing_column")
        .when(col("field_count") >= fields_needed, None)
        .when(text == "", "blank_line")
        .otherwise("short_line")
    )
    return (
        with_column_evaluated_once(
            _select_data_lines(lines, max_broadcast_files), "fields", split(text, ",")
        )
        .withColumn("field_count", size("fields"))
        .withColumn("reason", reason)
    )


def select_rejected_lines(validated_lines: DataFrame) -> DataFrame:
    """Return the lines rejected by :func:`validate_lines`, with their text unchanged."""
    leading_cols = ["file_id", "line_no", "reason", "field_count", "fields_needed"]
    other_cols = [
        name
        for name in validated_lines.columns
        if name not in (*leading_cols, "fields", "positions")
    ]
    return validated_lines.where(col("reason").isNotNull()).select(
        *leading_cols, *other_cols
    )


def _cell_expressions() -> list[str]:
    return [
        f"get(fields, positions[{index}] - 1) AS {name}"
        for index, name in enumerate(RECORD_COLUMNS.values())
    ]


def _select_accepted_cells(validated_lines: DataFrame) -> DataFrame:
    return validated_lines.where(col("reason").isNull()).selectExpr(
        "file_id", "line_no", *_cell_expressions()
    )


def route_lines(validated_lines: DataFrame, delivery: str) -> DataFrame:
    """Convert each line from :func:`validate_lines` to a ``message`` or a ``reject`` in one pass."""
    is_accepted = col("reason").isNull()
    return clean_features(
        validated_lines.selectExpr("*", *_cell_expressions()), "double"
    ).select(
        when(is_accepted, struct(*message_columns(delivery))).alias("message"),
        when(
            ~is_accepted, struct(*select_rejected_lines(validated_lines).columns)
        ).alias("reject"),
    )


def parse_accepted_flows(
    validated_lines: DataFrame, number_type: str = "double"
) -> DataFrame:
    """Parse lines accepted by :func:`validate_lines` into flows; invalid features become 0."""
    return clean_features(_select_accepted_cells(validated_lines), number_type)


def build_cleaning_report(validated_lines: DataFrame) -> DataFrame:
    """Count, per feature, the accepted cells that are numeric and those set to 0, by reason."""
    kind = col("kind")
    invalid_kinds = ("blank", "non_finite", "other_text")
    counts = (
        _select_accepted_cells(validated_lines)
        .select(posexplode(array(*FEATURES)).alias("nth", "cell"))
        .select("nth", cell_kind(col("cell")).alias("kind"))
        .groupBy("nth")
        .agg(
            count("*").alias("cells"),
            count_if(kind.isin("number", "zero")).alias("numbers"),
            count_if(kind == "zero").alias("true_zeros"),
            *(
                count_if(kind == invalid_kind).alias(invalid_kind)
                for invalid_kind in invalid_kinds
            ),
        )
    )
    feature_names = create_summary_df(
        validated_lines.sparkSession,
        enumerate(FEATURE_HEADERS),
        schema_of(nth=INT, feature=STRING),
    )
    return feature_names.join(counts, "nth", "left").drop("nth").fillna(0)
