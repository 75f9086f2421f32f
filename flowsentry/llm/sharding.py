"""A seeded two-pass shuffle into shards, with DataFrame functions only.

The first pass scatters the records by hash into buckets that fit in memory. The second gives each
bucket a Fisher-Yates shuffle. The buckets, laid end to end, are then a uniform permutation of all
records, which is cut into shards whose counts differ by one at most. Records cross the network
once: their places follow from the buckets' counts alone.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    element_at,
    explode,
    lead,
    least,
    lit,
    log2,
    nvl,
    octet_length,
    pmod,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import AtomicType, BinaryType, NullType, StringType, StructField

from flowsentry.functions.numbers import integer_divide
from flowsentry.operators.ordering import running_totals
from flowsentry.storage.scratch import Steps

# What a record takes besides its content, which also bounds the number of records in a bucket.
_RECORD_BYTES = 512
_BLOCK = 4096


def _serialize_field(field: StructField) -> Column:
    """A field of ``record`` as bytes. Maps can be neither hashed nor compared as they are."""
    value = col("record")[field.name]
    if isinstance(field.dataType, (StringType, BinaryType)):
        return value
    if isinstance(field.dataType, (AtomicType, NullType)):
        return value.cast("string")
    return to_json(struct(value.alias("value")))


def _with_shuffle_key(rows: DataFrame, seed: int) -> DataFrame:
    """Each row as a ``record``, with a random ``key`` and the ``bytes`` that it takes."""
    contents = [_serialize_field(field) for field in rows.schema]
    lengths = [nvl(octet_length(each), lit(-1)).cast("long") for each in contents]
    return rows.select(struct("*").alias("record")).select(
        "record",
        xxhash64(lit(seed), *contents, *lengths).alias("key"),
        sum(lengths, lit(_RECORD_BYTES)).alias("bytes"),
    )


def _salt_hot_keys(records: DataFrame, crowded_keys: DataFrame) -> DataFrame:
    """Give each copy of a much repeated record its own key, as hashes cannot tell them apart."""
    last, first = col("copies") - 1, col("first")
    copies = (
        records.join(crowded_keys, "key", "left_semi")
        .groupBy(sha2(to_json("record"), 256))
        .agg(
            *(F.first(name).alias(name) for name in records.columns),
            F.count("*").alias("copies")
        )
        .withColumn("first", explode(sequence(lit(0), last, lit(_BLOCK))))
        .repartition("key", "first")
        .withColumn("copy", explode(sequence(first, least(first + _BLOCK - 1, last))))
        .select("record", xxhash64("key", "copy").alias("key"), "bytes")
    )
    return records.join(crowded_keys, "key", "left_anti").unionByName(copies)


def _move_destination(move: Column, seed: int) -> Column:
    """Where a move of a bucket's shuffle puts its record.

    Step t of the inside-out Fisher-Yates shuffle makes two moves. Move t puts record t in a random
    place from 0 to t, and move ``count`` + t puts the record that it finds there in place t.
    """
    drawn = pmod(xxhash64(lit(seed), "bucket", move), move + 1)
    return when(move < col("count"), drawn).otherwise(move - col("count"))


def _with_last_moves(buckets: DataFrame, seed: int) -> DataFrame:
    """Add to each bucket the array ``last_move`` of each of its records; see :func:`_place`.

    Arrays cannot be changed in place, so swap after swap would take quadratic time. But a record
    moves on exactly when its place is next drawn. That links each move to the next one of the same
    record, and doubling the links reaches the end of every chain in logarithmic time.
    """
    move, count = col("move"), col("count")
    at_place = Window.partitionBy("bucket", _move_destination(move, seed)).orderBy(
        move % count, move.desc()
    )
    next_move = coalesce(count + lead(move % count).over(at_place), move)
    links = sort_array(collect_list(struct("move", "next")))["next"]
    doublings = sequence(lit(0), ceil(log2("count")))
    ends = aggregate(
        doublings, links, lambda hops, _: transform(hops, lambda to: hops[to])
    )
    return (
        buckets.repartition("bucket")
        .withColumn("move", explode(sequence(lit(0), 2 * count - 1)))
        .withColumn("next", next_move)
        .groupBy(*buckets.columns)
        .agg(F.slice(ends, 1, count.cast("int")).alias("last_move"))
    )


def shuffle_into_shards(
    rows: DataFrame, shards: int, seed: int = 0, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """Add each row's ``shard``, from 0, and its ``slot`` in that shard, gapless from 0.

    The outcome depends on the rows and the arguments alone, not on partitions or cores. Nulls and
    texts of any length are content like any other. Repeated rows all stay, and so many copies as
    would strain a bucket are scattered too. Columns named ``shard`` or ``slot`` are replaced. With
    fewer rows than shards some shards are empty, and no rows give no rows.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    records = _with_shuffle_key(rows, seed)
    with Steps(rows.sparkSession, "shards") as steps:
        keys = steps.save(
            records.groupBy("key").agg(
                F.count("*").alias("copies"), F.sum("bytes").alias("bytes")
            )
        )
        crowded = (col("copies") > 1) & (col("bytes") > bucket_bytes / 8)
        total, size, any_crowded = keys.agg(
            nvl(F.sum("copies"), lit(1)), nvl(F.sum("bytes"), lit(0)), bool_or(crowded)
        ).first()
        if any_crowded:
            records = _salt_hot_keys(
                records, steps.result(keys.where(crowded).select("key"))
            )
            keys = steps.save(records.select("key", lit(1).alias("copies")))
        bucket = pmod("key", lit(max(shards, -(-size // bucket_bytes)))).alias("bucket")
        counts = keys.groupBy(bucket).agg(F.sum("copies").alias("count"))
        block = integer_divide(col("bucket"), _BLOCK)
        laid_out = running_totals(counts, [], block, ["bucket"], {"end": col("count")})
        buckets = steps.result(_with_last_moves(laid_out, seed))

    arrival = row_number().over(Window.partitionBy("bucket").orderBy("key"))
    place = _move_destination(element_at("last_move", col("arrival")), seed)
    shard = integer_divide(col("position") * shards, total)
    slot = col("position") - integer_divide(shard * total + (shards - 1), shards)
    sharded = (
        col("record").withField("shard", shard.cast("int")).withField("slot", slot)
    )
    return (
        records.select("record", "key", bucket)
        .withColumn("arrival", arrival)
        .join(buckets, "bucket")
        .withColumn("position", col("end") - col("count") + place)
        .select(sharded.alias("record"))
        .select("record.*")
    )


def write_shards(rows: DataFrame, path: str, shards: int, seed: int = 0) -> DataFrame:
    """Write shuffled rows as Parquet to the folders ``shard=N`` of a new ``path``, and read them.

    Each task writes the buckets that it holds, in the order of their slots.
    """
    sharded = shuffle_into_shards(rows, shards, seed)
    in_order = sharded.sortWithinPartitions("shard", "slot")
    in_order.write.partitionBy("shard").parquet(path, compression="zstd")
    return rows.sparkSession.read.schema(sharded.schema).parquet(path)
