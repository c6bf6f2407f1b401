"""Groups of near-duplicate documents: banded MinHash, Bayesian pruning, exact confirmation.

1. Texts with equal shingle sets are one text from here on.
2. Texts that share a band of their signatures are candidates.  Listing all pairs of a bucket
   would grow with the square of its size, so texts are first compared with one pivot of their
   bucket, which already ties most groups together.  A bucket whose texts are still in several
   groups is then compared as a whole within tasks: in tiles of two blocks of texts, from which
   only confirmed links come out, and no more than it takes to tie their groups together.
3. Pairs compare their signatures batch by batch and go as soon as the chance that their
   similarity reaches the threshold falls below the chosen miss probability.
4. The whole shingle sets of the surviving pairs decide.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from hashlib import blake2b
from math import ceil, comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadroi.llm.storage import stored
from leadroi.operators.graph import linked_groups

#: Bands of a signature and hashes in each: at similarity 0.8 a pair shares no band once in two million.
BANDS, ROWS = 48, 6
#: Hashes that are compared before the next decision, and the chance of losing a pair at each one.
BATCH, MISS = 32, 1e-6
#: After the first pivot round, others follow while more pairs than this are open for each text in a bucket
#: and the last round has closed half of them.
OPEN_PAIRS = 200
#: Texts and shingles that a block of a bucket holds, about.
BLOCK_TEXTS, BLOCK_SHINGLES = 1024, 1_000_000
#: One bit of each of the first hashes, in 64-bit numbers; join conditions compare them.
WORDS = 4
MIX = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93))


class WordHashes(dict):
    """64-bit hashes of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= 1_000_000:
            self.clear()
        value = self[word] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        return value


def shingles(text: str | None, size: int, hashes: WordHashes) -> np.ndarray:
    """Hashes of a text's distinct shingles, sorted.

    Words end at ASCII white space, and A-Z count as a-z.  A text of fewer words than a
    shingle has is one shingle; one without words has none.
    """
    words = text.encode("utf-8", "replace").lower().split() if isinstance(text, str) else []
    if not words:
        return np.empty(0, "u8")
    h = np.fromiter(map(hashes.__getitem__, words), "u8", len(words))
    size = min(size, len(h))
    out = np.full(len(h) - size + 1, size, "u8")
    for i in range(size):
        out = (out ^ h[i : len(h) - size + 1 + i]) * MIX[0]
        out ^= out >> np.uint64(29)
    out = out * MIX[1]
    return np.unique(out ^ (out >> np.uint64(32)))


def _signature(values: np.ndarray, factors: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over a set."""
    short = (values >> np.uint64(32)).astype("u4")
    best = np.full(len(factors), 0xFFFFFFFF, "u4")
    for at in range(0, len(short), 2048):
        part = short[at : at + 2048]
        np.minimum(best, (factors[:, None] * part + offsets[:, None]).min(1), out=best)
    return best


def signatures(docs: DataFrame, size: int) -> DataFrame:
    """(row_id, doc_id, n_shingles, content, bands, bits, sketch) of each row.

    content identifies the shingle set, bands has a number for each band, bits one bit and
    sketch one byte for each hash.  They are null for texts without words.
    """

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes, random = WordHashes(), np.random.default_rng(7)
        factors, offsets = random.integers(0, 1 << 32, (2, BANDS * ROWS), "u4")
        factors |= np.uint32(1)
        for batch in batches:
            rows = []
            for *ids, text in zip(batch["row_id"].array, batch["doc_id"].array, batch["text"].array):
                values = shingles(text, size, hashes)
                if not len(values):
                    rows.append((*ids, 0, None, None, None, None))
                    continue
                signature = _signature(values, factors, offsets)
                bands = np.arange(BANDS, dtype="u8")
                for column in signature.reshape(BANDS, ROWS).T.astype("u8"):
                    bands = (bands ^ column) * MIX[2]
                    bands ^= bands >> np.uint64(31)
                content = blake2b(values.tobytes(), digest_size=16).digest()
                bits = np.packbits((signature[: 64 * WORDS] >> np.uint32(8)).astype("u1") & 1).view("i8")
                rows.append((*ids, len(values), content, bands.view("i8"), bits, signature.astype("u1").tobytes()))
            yield pd.DataFrame(rows, columns=["row_id", "doc_id", "n_shingles", "content", "bands", "bits", "sketch"])

    # As a string, a doc_id keeps all its digits in pandas when others are null.
    signed = docs.select("row_id", F.col("doc_id").cast("string"), "text").mapInPandas(
        sign, "row_id long, doc_id string, n_shingles long, content binary, bands array<long>, bits array<long>, sketch binary"
    )
    return signed.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


@cache
def least_matches(threshold: float, compared: int) -> int:
    """Matches among the compared hashes below which a pair is given up.

    With every similarity equally likely beforehand, the chance that it reaches the threshold
    after m matches is that of a binomial count of compared + 1 trials being m at most.
    """
    total = 0.0
    for m in range(compared + 1):
        total += comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if total >= MISS:
            return m
    return compared


def still_possible(left: np.ndarray, right: np.ndarray, threshold: float) -> np.ndarray:
    """The rows in which two arrays of signatures leave a chance of the threshold after every batch."""
    rows, matches = np.arange(len(left)), np.zeros(len(left), int)
    for start in range(0, left.shape[1], BATCH):
        part = slice(start, start + BATCH)
        matches = matches + (left[rows, part] == (right[rows, part] if len(right) > 1 else right[:, part])).sum(1)
        likely = matches >= least_matches(threshold, min(start + BATCH, left.shape[1]))
        rows, matches = rows[likely], matches[likely]
    return rows


def _likely(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """The pairs (a, b) whose signatures leave a chance of the threshold."""

    @F.pandas_udf("boolean")
    def possible(a: pd.Series, b: pd.Series) -> pd.Series:
        left, right = (np.frombuffer(b"".join(x), "u1").reshape(len(a), BANDS * ROWS) for x in (a, b))
        return pd.Series(np.isin(np.arange(len(a)), still_possible(left, right, threshold)))

    sketch = lambda side: sketches.select(F.col("row_id").alias(side), F.col("sketch").alias(f"sketch_{side}"))
    both = pairs.join(sketch("a"), "a").join(sketch("b"), "b")
    return both.filter(possible("sketch_a", "sketch_b")).select("a", "b")


def _texts_of(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows with these ids, stored, so that only their texts take part in joins."""
    return stored(docs.join(stored(ids.distinct()), "row_id", "left_semi"))


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole shingle sets are similar enough."""

    @F.pandas_udf("boolean")
    def similar(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        hashes = WordHashes()
        for a, b in batches:
            out, last, left = [], None, None
            for x, y in zip(a.array, b.array):
                if x != last:
                    last, left = x, shingles(x, size, hashes)
                right = shingles(y, size, hashes)
                shared = len(np.intersect1d(left, right, assume_unique=True))
                out.append(100 * shared >= percent * (len(left) + len(right) - shared))
            yield pd.Series(out, dtype=bool)

    docs = _texts_of(pairs.select(F.col("a").alias("row_id")).union(pairs.select("b")), docs)
    text = lambda side: docs.select(F.col("row_id").alias(side), F.col("text").alias(f"text_{side}"))
    # Pairs are small beside the work that they stand for, so their bytes don't tell how many tasks they need.
    tasks = int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    both = pairs.repartition(tasks, "a").sortWithinPartitions("a").join(text("a"), "a").join(text("b"), "b")
    return both.filter(similar("text_a", "text_b")).select("a", "b")


def _by_tile(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The rows of each tile, from batches in the order of tiles."""
    held = None
    for batch in batches:
        held = batch if held is None else pd.concat([held, batch], ignore_index=True)
        if len(held):
            unfinished = held["tile"] == held["tile"].iloc[-1]
            for _, rows in held[~unfinished].groupby("tile", sort=False):
                yield rows
            held = held[unfinished]
    if held is not None and len(held):
        yield held


def _candidates(tile: pd.DataFrame, percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Places of texts in a tile, each with those of its likely partners in other groups.

    A pair that shares several bands is left to the tile of the first one.
    """
    sketches = np.frombuffer(b"".join(tile["sketch"]), "u1").reshape(len(tile), -1)
    bands = np.frombuffer(b"".join(tile["marks"]), "i4").reshape(len(tile), -1)
    band, side = tile["band"].iloc[0], tile["side"].to_numpy()
    roots, sizes = tile["root"].to_numpy(), tile["n_shingles"].to_numpy()
    first, second = np.flatnonzero(side == 0), np.flatnonzero(side == 1)
    for k, i in enumerate(first):
        other = second if len(second) else first[k + 1 :]
        alike = 100 * np.minimum(sizes[other], sizes[i]) >= percent * np.maximum(sizes[other], sizes[i])
        other = other[alike & (roots[other] != roots[i])]
        other = other[(bands[other] == bands[i]).argmax(1) == band] if len(other) else other
        if len(other):
            other = other[still_possible(sketches[other], sketches[i : i + 1], percent / 100)]
        if len(other):
            yield i, other


def _with_likely_partners(percent: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Keeps the (tile, row_id) of texts with a likely partner in their tile."""

    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for tile in _by_tile(batches):
            places = [x for i, other in _candidates(tile, percent) for x in (i, *other)]
            if places:
                yield tile.iloc[np.unique(places)][["tile", "row_id"]]

    return keep


def _tile_links(size: int, percent: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Confirmed links (a, b) between the groups of a tile, at most one fewer than it has groups."""

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        for tile in _by_tile(batches):
            sets = [shingles(text, size, hashes) for text in tile["text"].array]
            sizes = np.array([len(x) for x in sets])
            values = np.concatenate(sets)
            order = values.argsort()
            values, owners = values[order], np.repeat(np.arange(len(sets)), sizes)[order]
            groups, ids, links = tile["root"].to_numpy().copy(), tile["row_id"].to_numpy(), []
            for i, other in _candidates(tile, percent):
                start, end = np.searchsorted(values, sets[i]), np.searchsorted(values, sets[i], "right")
                counts = end - start
                places = np.arange(counts.sum()) + np.repeat(start - counts.cumsum() + counts, counts)
                shared = np.bincount(owners[places], minlength=len(sets))[other]
                for j in other[100 * shared >= percent * (sizes[i] + sizes[other] - shared)]:
                    if groups[i] != groups[j]:
                        groups[groups == groups[j]] = groups[i]
                        links.append((ids[i], ids[j]))
            yield pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    return link


def _compared_buckets(rows: DataFrame, sizes: DataFrame, texts: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) that tie the groups of each bucket together, from rows (band, value, row_id, root).

    sizes has the number of texts (n) and shingles (total) of each group in a bucket.  A bucket is cut
    into blocks: a group that would fill several has blocks of its own, all others share some.  Every
    two blocks are a tile, unless they belong to the same group.
    """
    bucket = ["band", "value"]
    parts = lambda n, total: F.ceil(F.greatest(n / BLOCK_TEXTS, total / BLOCK_SHINGLES))
    sizes = sizes.withColumn("parts", parts(F.col("n"), F.col("total"))).withColumn("owner", F.when(F.col("parts") > 1, F.col("root")).otherwise(-1))
    cut = sizes.groupBy(*bucket, "owner").agg(parts(F.sum("n"), F.sum("total")).alias("parts"))
    cut = stored(cut)
    blocks = cut.select(*bucket, "owner", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    own = F.struct("owner", "part")
    pairs = blocks.select(*bucket, own.alias("x")).join(blocks.select(*bucket, own.alias("y")), bucket)
    pairs = pairs.filter("x = y and x.owner = -1 or x < y and (x.owner != y.owner or x.owner = -1)")
    tiles = stored(pairs.withColumn("tile", F.monotonically_increasing_id()))
    sides = F.when(F.col("x") == F.col("y"), F.array("x")).otherwise(F.array("x", "y"))
    tiles = tiles.select(*bucket, "tile", F.posexplode(sides).alias("side", "block")).select(*bucket, "tile", "side", "block.*")

    large = cut.filter("owner != -1").select(*bucket, F.col("owner").alias("root"), "owner")
    rows = rows.join(large, [*bucket, "root"], "left").withColumn("owner", F.coalesce("owner", F.lit(-1).cast("long")))
    rows = rows.join(cut, [*bucket, "owner"]).withColumn("part", F.pmod(F.xxhash64("row_id"), "parts"))
    rows = rows.join(tiles, [*bucket, "owner", "part"]).select("tile", "side", "band", "row_id", "root")
    # Half of each band's number is enough to tell bands apart.
    marks = F.unhex(F.array_join(F.transform("bands", lambda x: F.lpad(F.hex(x.bitwiseAND(0xFFFFFFFF)), 8, "0")), ""))
    rows = stored(rows.join(texts.select("row_id", "n_shingles", "sketch", marks.alias("marks")), "row_id"))
    in_tiles = lambda df: df.repartition("tile").sortWithinPartitions("tile")
    likely = stored(in_tiles(rows).mapInPandas(_with_likely_partners(percent), "tile long, row_id long"))
    rows = rows.join(likely, ["tile", "row_id"]).join(_texts_of(likely.select("row_id"), docs), "row_id")
    return in_tiles(rows).mapInPandas(_tile_links(size, percent), "a long, b long")


def _groups(texts: DataFrame, links: DataFrame) -> DataFrame:
    """(row_id, root) of each text; only texts with links take part in the search for groups."""
    linked = linked_groups(links).withColumnRenamed("node", "row_id")
    return stored(texts.select("row_id").join(linked, "row_id", "left").select("row_id", F.coalesce("root", "row_id").alias("root")))


def numbered(docs: DataFrame) -> DataFrame:
    """The documents, stored, with a number for each row in the column __row."""
    return stored(docs.withColumn("__row", F.monotonically_increasing_id()))


def _grouped(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(row_id, doc_id, n_shingles, component_id, group_id) of each numbered document.

    group_id is the row_id of the group's first document: the one with the smallest doc_id, and
    of several such rows or of rows without a doc_id the one with the smallest number.
    """
    rows = docs.select(F.col("__row").alias("row_id"), "doc_id", "text")
    docs = rows.select("row_id", "text")
    signed = stored(signatures(rows, size))
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    texts = signed.filter("content is not null").groupBy("content").agg(
        F.min(F.struct(first.alias("first"), "n_shingles", "bands", "bits", "sketch")).alias("text")
    ).select("text.first.*", "text.*", "content").drop("first")
    texts = stored(texts)
    buckets = texts.select("row_id", "n_shingles", F.posexplode("bands").alias("band", "value"))
    shared = buckets.groupBy("band", "value").agg(F.count("*").alias("n")).filter("n > 1").select("band", "value")
    buckets = stored(buckets.join(shared, ["band", "value"]))
    bits = [f"bits{i}" for i in range(WORDS)]
    traits = texts.select("row_id", *[F.col("bits")[i].alias(name) for i, name in enumerate(bits)])
    matching = least_matches((1 + percent / 100) / 2, 64 * WORDS)

    known = texts.select("row_id", F.col("row_id").alias("root"))
    links, rounds, before = None, 0, float("inf")
    while True:
        # Buckets whose texts are in several groups, and how many pairs across groups they hold.
        grouped = buckets.join(known, "row_id")
        sizes = grouped.groupBy("band", "value", "root").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("total"))
        mixed = sizes.groupBy("band", "value").agg(F.sum("n").alias("all"), F.sum(F.col("n") * F.col("n")).alias("same"))
        # A pivot round has compared both texts of a bucket of two.
        mixed = stored(mixed.filter((F.col("all") * F.col("all") > F.col("same")) & (F.col("all") > (2 if rounds else 1))))
        open_pairs, members = mixed.agg(F.sum((F.col("all") * F.col("all") - F.col("same")) / 2), F.sum("all")).first()
        if not open_pairs:
            break
        mixed = mixed.select("band", "value")
        open_rows = grouped.join(mixed, ["band", "value"])
        if rounds and (open_pairs <= OPEN_PAIRS * members or open_pairs > before / 2):
            sizes = sizes.join(mixed, ["band", "value"])
            links = links.union(stored(_compared_buckets(open_rows.drop("n_shingles"), sizes, texts, docs, size, percent)))
            known = _groups(texts, links)
            break
        before = open_pairs
        open_rows = open_rows.join(traits, "row_id")
        traits_of_pivot = ("row_id", "n_shingles", "root", *bits)
        order = F.struct(F.xxhash64("row_id", F.lit(rounds)).alias("order"), *traits_of_pivot)
        pivots = open_rows.groupBy("band", "value").agg(F.min(order).alias("pivot"))
        pivots = pivots.select("band", "value", *[F.col(f"pivot.{c}").alias(f"{c}_b") for c in traits_of_pivot])
        alike = (
            (F.least("n_shingles", "n_shingles_b") * 100 >= F.greatest("n_shingles", "n_shingles_b") * percent)
            & (F.col("root") != F.col("root_b"))
            & (sum(F.bit_count(F.col(name).bitwiseXOR(F.col(f"{name}_b"))) for name in bits) <= 64 * WORDS - matching)
        )
        pairs = open_rows.join(pivots, ["band", "value"]).filter(alike)
        pairs = pairs.select(F.least("row_id", "row_id_b").alias("a"), F.greatest("row_id", "row_id_b").alias("b")).distinct()
        new = stored(_confirmed(stored(_likely(pairs, texts, percent / 100)), docs, size, percent))
        links = new if links is None else links.union(new)
        known = _groups(texts, links)
        rounds += 1

    # The representative of a group is chosen among those of its texts.
    found = texts.join(known, "row_id").select("content", "root", first.alias("first"))
    best = found.groupBy("root").agg(F.min("first").alias("first"))
    best = found.select("content", "root").join(best, "root").select("content", "first")
    whole = signed.select("row_id", "doc_id", "n_shingles", "content").join(best, "content", "left")
    return whole.select("row_id", "doc_id", "n_shingles", F.coalesce("first", first).alias("first")).select(
        "row_id", "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id"), F.col("first.row_id").alias("group_id")
    )


def near_duplicate_groups(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept, group_id) of each document (doc_id, text).

    Documents are linked if their sets of `size`-word shingles have a Jaccard similarity of
    `percent` or more; component_id is the smallest doc_id that links lead to.  A text without
    words is alone.  Each row is a document of its own, also if its doc_id is null or repeats
    another's; group_id tells groups apart where component_id doesn't, and differs between runs.
    One row of each group is kept.
    """
    groups = _grouped(numbered(docs.select("doc_id", "text")), size, percent)
    return groups.select("doc_id", "n_shingles", "component_id", (F.col("row_id") == F.col("group_id")).alias("kept"), "group_id")


def keep_first(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One row of each group of near duplicates, the one with the smallest doc_id, and its own columns only."""
    held = numbered(docs)
    kept = _grouped(held, size, percent).filter("row_id = group_id").select(F.col("row_id").alias("__row"))
    return held.join(kept, "__row", "left_semi").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document, by two-word shingles and a similarity of 0.8."""
    return near_duplicate_groups(spark.read.parquet(f"{folder}/documents.parquet"), size=2)
