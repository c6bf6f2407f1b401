"""Uniform shuffle of a corpus into shards of exact sizes.

How many rows each input partition sends to each shard is drawn before any row moves.
These counts, the communication matrix, follow the multivariate hypergeometric law that a
uniform permutation of all rows would give, and the rows of every shard add up exactly.
Each partition then permutes its own rows and deals them out by its counts, and each shard
permutes what it received.

The matrix is drawn in two levels, first for groups of partitions and then within each
group, so no task folds over more than about the square root of the partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadroi.llm.columns import let
from leadroi.llm.storage import checkpointed

#: Partitions whose counts one task draws in turn.
GROUP = 512
#: Rows of a shard that one task orders, on average.
BLOCK_ROWS = 200_000
#: Standard deviations around the mean that a draw covers; what lies beyond is less likely than 2^-64.
REACH = 10


def _uniform(*keys: Column) -> Column:
    """A number from 0 to 1 that depends on the keys alone."""
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def _hypergeometric(total: Column, marked: Column, drawn: Column, seed: Column) -> Column:
    """How many marked rows are among `drawn` rows taken at random from `total`.

    Goes through the possible counts once.  Each replaces the choice so far with the chance
    that it has among the counts seen; weights follow from the ratio of neighbours.
    """
    lowest = F.greatest(F.lit(0), drawn + marked - total)
    highest = F.least(drawn, marked)

    def choose(low: Column, high: Column) -> Column:
        up = lambda k: ((marked - k + 1) * (drawn - k + 1)) / (k * (total - marked - drawn + k)).cast("double")

        def step(a: Column, k: Column) -> Column:
            weight = F.when(k == low, F.lit(1.0)).otherwise(a["weight"] * up(k.cast("double")))
            return let(
                F.struct(weight.alias("weight"), (a["sum"] + weight).alias("sum")),
                lambda b: F.struct(
                    b["weight"].alias("weight"),
                    b["sum"].alias("sum"),
                    F.when(_uniform(seed, k) * b["sum"] < b["weight"], k).otherwise(a["choice"]).alias("choice"),
                ),
            )

        start = F.struct(F.lit(0.0).alias("weight"), F.lit(0.0).alias("sum"), low.alias("choice"))
        return F.aggregate(F.sequence(low, high), start, step, lambda a: a["choice"])

    share = marked / F.greatest(total, F.lit(1)).cast("double")
    mean = drawn * share
    reach = F.ceil(REACH * F.sqrt(mean * (1 - share)) + REACH).cast("long")
    bounds = F.struct(
        F.greatest(lowest, F.floor(mean).cast("long") - reach).alias("low"),
        F.least(highest, F.ceil(mean).cast("long") + reach).alias("high"),
    )
    return let(bounds, lambda b: choose(b["low"], b["high"]))


def _sum(xs: Column) -> Column:
    return F.aggregate(xs, F.lit(0).cast("long"), lambda a, x: a + x)


def _deal(count: Column, room: Column, seed: Column) -> Column:
    """Of `count` rows, how many go to each shard, where `room` says what the shards still take."""
    start = F.struct(
        count.alias("rows"), _sum(room).alias("room"), F.array().cast("array<bigint>").alias("dealt")
    )

    def step(a: Column, free: Column) -> Column:
        here = _hypergeometric(a["room"], free, a["rows"], F.xxhash64(seed, F.size(a["dealt"])))
        return let(
            here,
            lambda x: F.struct(
                (a["rows"] - x).alias("rows"), (a["room"] - free).alias("room"), F.concat(a["dealt"], F.array(x)).alias("dealt")
            ),
        )

    return F.aggregate(room, start, step, lambda a: a["dealt"])


def _matrix(parts: Column, room: Column) -> Column:
    """For each part (key, rows, ...), in turn, its row of the communication matrix.

    The result is an array of (part, dealt).
    """
    start = F.struct(room.alias("room"), F.transform(F.slice(parts, 1, 0), lambda p: F.struct(p.alias("part"), room.alias("dealt"))).alias("out"))

    def step(a: Column, part: Column) -> Column:
        return let(
            _deal(part["rows"], a["room"], part["seed"]),
            lambda dealt: F.struct(
                F.zip_with(a["room"], dealt, lambda r, x: r - x).alias("room"),
                F.concat(a["out"], F.array(F.struct(part.alias("part"), dealt.alias("dealt")))).alias("out"),
            ),
        )

    return F.aggregate(parts, start, step, lambda a: a["out"])


def communication_matrix(counts: DataFrame, shards: int, seed: int) -> DataFrame:
    """Rows that each partition sends to each shard: (part, dealt), dealt an array of counts.

    `counts` has a row (part, rows) for each partition.  Shards get equal shares of all rows,
    the first ones a row more where the rows don't divide evenly.
    """
    listed = lambda key, salt: F.sort_array(F.collect_list(F.struct(key, "rows", F.xxhash64(F.lit(seed + salt), key).alias("seed"))))
    groups = counts.groupBy(F.floor(F.col("part") / GROUP).alias("group")).agg(
        F.sum("rows").alias("rows"), listed(F.col("part"), 0).alias("parts")
    )
    total = F.col("total")
    room = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.floor(total / shards).cast("long") + F.when(s < total % shards, 1).otherwise(0)
    )
    whole = groups.agg(F.sum("rows").alias("total"), listed(F.col("group"), 1).alias("groups"))
    split = whole.filter("total > 0").withColumn("room", room).select(F.explode(_matrix(F.col("groups"), F.col("room"))).alias("g"))
    split = split.select(F.col("g.part.group").alias("group"), F.col("g.dealt").alias("room"))
    drawn = groups.join(split, "group").select(F.explode(_matrix(F.col("parts"), F.col("room"))).alias("p"))
    return drawn.select(F.col("p.part.part").alias("part"), F.col("p.dealt").alias("dealt"))


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add shard (0 to shards - 1) and slot (place in the shard, gapless from 0) to every row.

    Every assignment of rows to places is as likely as any other.  Shard sizes differ by one
    row at most.  Repeated rows and nulls are rows like any others.  Columns named shard or
    slot are replaced.  The rows are stored first, so that a task that runs again finds the same
    partition; pass only the columns that should move.
    """
    own = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("row"))
    stored = checkpointed(packed.withColumns({"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}))
    matrix = communication_matrix(stored.groupBy("part").agg(F.count("*").alias("rows")), shards, seed)

    local = Window.partitionBy("part").orderBy(F.xxhash64(F.lit(seed), "place"), "place")
    sent = matrix.withColumn("after", _running(F.col("dealt")))
    ranked = stored.withColumn("rank", F.row_number().over(local)).join(sent.select("part", "after"), "part")
    shard = F.size(F.filter("after", lambda x: x < F.col("rank")))
    dealt = ranked.select("row", "place", shard.alias("shard"))

    # Within a shard: random blocks, a random order in each, and the rows of the blocks before it.
    blocks = 1 + stored.count() // (shards * BLOCK_ROWS)
    second = F.xxhash64(F.lit(seed + 1), "place")
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64(F.lit(seed + 2), "place"), F.lit(blocks)))
    sizes = dealt.groupBy("shard", "block").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("shard", "block").orderBy(second, "place")
    placed = dealt.withColumn("rank", F.row_number().over(within)).join(starts, ["shard", "block"])
    return placed.select(*[F.col(f"row.`{c}`").alias(c) for c in own], "shard", (F.col("start") + F.col("rank") - 1).alias("slot"))


def _running(xs: Column) -> Column:
    """Running sums of a short array."""
    return F.transform(xs, lambda _, i: _sum(F.slice(xs, F.lit(1), i + 1)))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards whose row counts differ by one at most."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return shuffle_into_shards(docs, 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
