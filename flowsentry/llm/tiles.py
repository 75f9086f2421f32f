"""Split pairwise comparisons within groups of any size into tiles that fit in one task's memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    nvl,
    pmod,
    sequence,
    when,
    xxhash64,
)

from flowsentry.storage.scratch import Steps


def assign_tiles(
    members: DataFrame, group_cols: Sequence[str], block_size: int, steps: Steps
) -> DataFrame:
    """Assign tiles so that each probe-resident pair in a group appears in exactly one ``tile``.

    Each member has an ``id`` and a ``size``, and is flagged as ``probe`` (query side), ``resident``
    (index side) or both. Each side of a group is hash-partitioned into blocks of about
    ``block_size``, and a tile pairs one block from each side. The result has one row per member and
    assigned tile, with the flags set to the member's roles in that tile.
    """

    def count_blocks(role: str) -> Column:
        sizes = when(col(role), least("size", lit(block_size)))
        return greatest(ceil(F.sum(sizes) / block_size), lit(1))

    grid_shapes = members.groupBy(*group_cols).agg(
        count_blocks("probe").alias("height"), count_blocks("resident").alias("width")
    )
    height = col("height")
    width = col("width")
    tile = col("tile")
    row_start = pmod(xxhash64("id"), height) * width
    grid_column = pmod(xxhash64("id"), width)
    empty_array = array().cast("array<long>")
    probe_tiles = when(col("probe"), sequence(row_start, row_start + width - 1))
    resident_tiles = when(
        col("resident"), sequence(grid_column, height * width - 1, width)
    )
    return (
        members.join(
            steps.save(grid_shapes.where(height * width > 1)), list(group_cols), "left"
        )
        .fillna(1, ["height", "width"])
        .withColumn(
            "tile",
            explode(
                array_union(
                    nvl(probe_tiles, empty_array), nvl(resident_tiles, empty_array)
                )
            ),
        )
        .withColumn("probe", col("probe") & (tile - tile % width == row_start))
        .withColumn("resident", col("resident") & (tile % width == grid_column))
        .drop("size", "height", "width")
    )
