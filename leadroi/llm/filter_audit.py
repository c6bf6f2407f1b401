"""What each quality filter does at each place of each order in which filters can be applied.

A filter that looks harsh alone may remove little after others, and the other way round.  Documents
are counted once, by the set of filters that they fail (a cell of the mask table).  A recursive
query then extends prefixes of filter orders by the letters that they don't use yet and tells, for
each cell, what the new step does to its documents.  Its size depends on the number of filters only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadroi.llm.columns import words
from leadroi.llm.storage import stored

#: A step removes a document that fails its filter, unless an earlier step of the order has removed it.
ORDERS = """
WITH RECURSIVE steps AS (
    SELECT failed, '' AS prefix, 0 AS applied, 0 AS step, '' AS letter,
           false AS kept, false AS removed, false AS redundant, false AS only_failure
    FROM {masks}
    UNION ALL
    SELECT failed, concat(prefix, substring({letters}, place + 1, 1)), applied | shiftleft(1, place), step + 1,
           substring({letters}, place + 1, 1),
           (failed & (applied | shiftleft(1, place))) = 0,
           (failed & shiftleft(1, place)) != 0 AND (failed & applied) = 0,
           (failed & shiftleft(1, place)) != 0 AND (failed & applied) != 0,
           failed = shiftleft(1, place)
    FROM steps
    LATERAL VIEW explode(filter(sequence(0, length({letters}) - 1), place -> (applied & shiftleft(1, place)) = 0)) unused AS place
)
SELECT * FROM steps WHERE step > 0
"""


def text_failures() -> dict[str, Column]:
    """The conditions on a single text, by letter: short, repetitive, in capitals, with symbols.

    They read the columns text and words.
    """
    text, found = F.col("text"), F.col("words")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {
        "A": F.size(found) < 200,
        "B": 100 * F.size(F.array_distinct(found)) < 50 * F.size(found),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def mask_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, good, toxic, n): documents by language, failed filters and labels.

    Bit i of failed stands for letter i of ABCDE.  E fails for a text that a smaller doc_id has, in any
    language.  Of rows with equal doc_ids one counts as the smaller, and rows without one come last.  A
    document without a label is neither good nor toxic; of repeated labels any counts.
    """
    texts = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("words", words(F.col("text")))
    failed = sum(F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_failures().values()))
    flagged = texts.select("doc_id", "part", failed.alias("failed"), F.unhex(F.sha2("text", 256)).alias("content"))
    labels = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    is_set = lambda c: F.coalesce(F.col(c), F.lit(False)).alias(c)
    rows = stored(flagged.join(labels, "doc_id", "left").select("doc_id", "content", "part", "failed", is_set("good"), is_set("toxic")))

    # All rows count as copies first; then the first row of each text moves to the cell without E.
    cell = ["part", "failed", "good", "toxic"]
    copy = F.col("failed").bitwiseOR(1 << len(text_failures())).alias("failed")
    first = rows.groupBy("content").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *cell)).alias("row")).select("row.*")
    first = first.groupBy(*cell).agg(F.count("*").alias("n"))
    every = rows.groupBy(*cell).agg(F.count("*").alias("n"))
    moves = every.withColumn("failed", copy).union(first.withColumn("failed", copy).withColumn("n", -F.col("n"))).union(first)
    return moves.groupBy(*cell).agg(F.sum("n").alias("n")).filter("n > 0")


def interactions(cells: DataFrame, letters: str) -> DataFrame:
    """A row for each part, order of all filters and step, from cells (part, failed, good, toxic, n).

    Of a part's documents, kept are left after the step and removed go in it; redundant fail its filter
    but went before; unique_fails fail no other filter.  good_lost and toxic_lost are removed ones with
    that label.  shapley is what the step's filter removes over all orders together.  Bit i of failed
    stands for letter i; up to six filters fit in the number of rows that Spark lets a recursion have.
    """
    cells = stored(cells)
    masks = cells.select("failed").distinct()
    steps = stored(cells.sparkSession.sql(ORDERS, masks=masks, letters=letters))
    count = lambda name, condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).alias(name)
    removed = F.col("removed")
    metrics = steps.join(cells, "failed").groupBy("part", "prefix", "step", "letter").agg(
        count("kept", F.col("kept")),
        count("removed", removed),
        count("redundant", F.col("redundant")),
        count("unique_fails", F.col("only_failure")),
        count("good_lost", removed & F.col("good")),
        count("toxic_lost", removed & F.col("toxic")),
    )
    orders = steps.filter(F.col("step") == len(letters)).select(F.col("prefix").alias("filter_order")).distinct()
    places = orders.select("filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
    places = places.select("filter_order", F.expr("left(filter_order, step)").alias("prefix"))
    filter_total = F.sum("removed").over(Window.partitionBy("part", "letter"))
    whole = places.join(metrics, "prefix").withColumn("shapley", filter_total)
    return whole.select("part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def document_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The interaction of five filters over all documents of a folder, by language."""
    cells = mask_cells(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return interactions(cells, "ABCDE")
