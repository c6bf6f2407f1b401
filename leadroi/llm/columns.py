"""Column expressions over whole texts that several operators share.

A word is a maximal run of characters other than ASCII white space.  Positions count
code points; ends are exclusive.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
#: Elements that a running sum adds up before it starts a new block.
BLOCK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with the value worked out once.

    A lambda evaluates every expression in its body anew for each element, those from
    outside it too; what it looks things up in has to be a variable.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The words of a text in order; a null or blank text has none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_RUN))


def with_matches(df: DataFrame, text: str, patterns: dict[str, str]) -> DataFrame:
    """Add a column for each pattern: its leftmost non-overlapping matches in a text column.

    Each is an array of (start, end, value); a null text gives null.  A pattern may not match
    the empty string.  The end of a match is a running sum over gaps and matches.  Appending to
    an array copies it, so sums are built in blocks, which keeps long arrays cheap.  The steps
    are columns of their own: nested in one expression they take Spark minutes to analyse.
    """
    zero = F.array(F.lit(0).cast("long"))
    col = lambda name, part: F.col(f"{name}__{part}")
    append = lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x))

    def add(df: DataFrame, part: str, make: Callable[[str, str], Column]) -> DataFrame:
        return df.withColumns({f"{name}__{part}": make(name, pattern) for name, pattern in patterns.items()})

    df = add(df, "found", lambda n, p: F.regexp_extract_all(F.col(text), F.lit(p), F.lit(0)))
    df = add(df, "gaps", lambda n, p: F.slice(F.split(F.col(text), p, -1), F.lit(1), F.size(col(n, "found"))))
    df = add(df, "steps", lambda n, p: F.zip_with(col(n, "gaps"), col(n, "found"), lambda a, b: (F.length(a) + F.length(b)).cast("long")))
    blocks = lambda n: F.sequence(F.lit(0), F.floor(F.size(col(n, "steps")) / BLOCK).cast("int"))
    part = lambda n, i: F.slice(col(n, "steps"), i * BLOCK + 1, F.lit(BLOCK))
    df = add(df, "sums", lambda n, p: F.transform(blocks(n), lambda i: F.aggregate(part(n, i), zero, append)))
    df = add(df, "before", lambda n, p: F.aggregate(col(n, "sums"), zero, lambda a, x: append(a, F.element_at(x, -1))))
    ends = lambda x, b: F.transform(F.slice(x, F.lit(2), F.lit(BLOCK)), lambda end: end + b)
    df = add(df, "ends", lambda n, p: F.flatten(F.zip_with(col(n, "sums"), F.slice(col(n, "before"), F.lit(1), F.size(col(n, "sums"))), ends)))
    spans = lambda m, end: F.struct((end - F.length(m)).alias("start"), end.alias("end"), m.alias("value"))
    df = df.withColumns({n: F.zip_with(col(n, "found"), col(n, "ends"), spans) for n in patterns})
    return df.drop(*[f"{n}__{x}" for n in patterns for x in ("found", "gaps", "steps", "sums", "before", "ends")])


def with_replaced(df: DataFrame, name: str, text: str, spans: str, mask: str) -> DataFrame:
    """Add the text column with a mask in place of its spans, one for spans that overlap.

    Spans are an array of (start, end, ...) in the order of their starts.  A span begins a new mask
    if all spans before it have ended.  To find a place in a text, Spark counts characters from its
    start, so each block of spans is looked up in the part of the text that it covers.
    """
    zero = F.array(F.lit(0).cast("long"))
    further = lambda sums, x: F.concat(sums, F.array(F.greatest(F.element_at(sums, -1), x)))
    whole, found = F.col(f"`{text}`"), F.col(spans)
    part = lambda i: F.slice(found, i * BLOCK + 1, F.lit(BLOCK))
    blocks = F.sequence(F.lit(0), F.floor(F.size(found) / BLOCK).cast("int"))
    df = df.withColumn("__ends", F.transform(blocks, lambda i: F.aggregate(part(i), zero, lambda a, x: further(a, x["end"]))))
    df = df.withColumn("__reach", F.aggregate("__ends", zero, lambda a, x: further(a, F.element_at(x, -1))))

    def masked(i: Column) -> Column:
        low = F.get("__reach", i)
        covered = F.substring(whole, (low + 1).cast("int"), (F.get("__reach", i + 1) - low).cast("int"))

        def piece(x: Column, end: Column, own: Column) -> Column:
            before = F.greatest(end, low)
            gap = F.substring(own, (before - low + 1).cast("int"), (x["start"] - before).cast("int"))
            return F.when(x["start"] >= before, F.concat(gap, F.lit(mask))).otherwise("")

        return let(covered, lambda own: F.array_join(F.zip_with(part(i), F.slice(F.get("__ends", i), F.lit(1), F.size(part(i))), lambda x, end: piece(x, end, own)), ""))

    rest = F.substring(whole, (F.element_at("__reach", -1) + 1).cast("int"), F.length(whole))
    clean = F.when(F.size(found) > 0, F.concat(F.array_join(F.transform(blocks, masked), ""), rest)).otherwise(whole)
    return df.withColumn(name, clean).drop("__ends", "__reach")
