"""SpotSigs fingerprints: chains of content words that follow common words.

Common words stand all over running text but rarely in menus and other boilerplate, so the
chains behind them, the signatures, describe what a document says.  Lists, tables and source code
have long stretches without common words; chains from these are signatures too, so that a
fingerprint covers the whole text.  It is the set of its signatures' checksums, and two
fingerprints are compared by their Jaccard similarity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadroi.llm.quality_rules import STOP_WORDS

_COMMON = "(?:" + "|".join(sorted({w for line in STOP_WORDS for w in line.split()})) + r")[^\s\p{L}]*+"
#: Common words that are passed over in a row; the next word counts as content whatever it is.
_SKIPPED = rf"(?:{_COMMON}\s++){{0,30}}+"
_CONTENT = rf"(?!{_COMMON}(?:\s|$))\S++"
#: Two content words; common words before and between them are passed over.  A chain begins at each
#: common word, and in stretches without one at each word that the chain before them doesn't hold.
CHAIN = rf"(?<!\S)(?=\S)(?={_SKIPPED}(\S++(?:\s++{_SKIPPED}\S++)?))(?:{_COMMON}(?=\s)(?:\s++{_CONTENT}){{0,2}}+|\S++)"
#: What texts of common words only are described by.
ANY_PAIR = r"(?<!\S)(?=(\S++(?:\s++\S++)?))\S"
#: Documents with neighbouring ids that are ordered together, at most.
RANGE = 2048


def fingerprint(text: Column) -> Column:
    """Sorted distinct checksums of a text's signatures; a null or blank text has none."""
    low = F.lower(F.coalesce(text, F.lit("")))
    found = F.regexp_extract_all(low, F.when(low.rlike(rf"(?<!\S){_CONTENT}"), F.lit(CHAIN)).otherwise(F.lit(ANY_PAIR)), F.lit(1))
    return F.sort_array(F.array_distinct(F.transform(found, lambda s: F.crc32(s.cast("binary")))))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two fingerprints; two empty ones are alike, and an empty one is like no other."""
    shorter, longer = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return (
        F.when(longer == 0, 1.0)
        .when(shorter == 0, 0.0)
        .when(a == b, 1.0)
        .otherwise(shared / (shorter + longer - shared))
    )


def with_next(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, text, stretch, extra) in which each document of a stretch precedes its successor.

    Stretches are ranges of doc_id, so unique ids bound their size.  Each ends with an extra row,
    the first document of the stretch that follows; the last one's successor is the first of all.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.floor(F.col("doc_id") / RANGE).alias("stretch"))
    firsts = docs.groupBy("stretch").agg(F.min("doc_id").alias("doc_id"))
    # One pair of numbers for each stretch goes through one task.
    order = Window.orderBy("stretch")
    before = F.coalesce(F.lag("stretch").over(order), F.max("stretch").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    heads = firsts.select("doc_id", before.alias("before"))
    small = firsts.count() <= 1_000_000
    extra = docs.join(F.broadcast(heads) if small else heads, "doc_id").select("doc_id", "text", F.col("before").alias("stretch"))
    return docs.withColumn("extra", F.lit(False)).unionByName(extra.dropDuplicates(["stretch"]).withColumn("extra", F.lit(True)))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, and how alike they are.

    The edited text has its last quarter replaced by the beginning of the next document.
    """
    order = Window.partitionBy("stretch").orderBy("extra", "doc_id", "text")
    rows = with_next(spark.read.parquet(f"{folder}/documents.parquet")).withColumn("next", F.lead("text").over(order))
    n = F.length("text")
    quarter = F.floor(n / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - quarter), F.substring("next", F.lit(1), quarter))
    rows = rows.withColumn("own", fingerprint(F.col("text"))).withColumn("next_own", F.lead("own").over(order)).filter("not extra")
    rows = rows.withColumn("edited", edited).withColumn("changed", fingerprint(F.col("edited")))
    shown = lambda x: F.array_join(F.transform(x, lambda v: F.lower(F.hex(v))), " ")
    return rows.select(
        "doc_id",
        n.cast("long").alias("n_chars"),
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        shown(F.col("own")).alias("fingerprint"),
        shown(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("next_own")).alias("near_next"),
    )
