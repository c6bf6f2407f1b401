"""Quality rules: a table of thresholds over text ratios, compiled into one projection.

Every ratio is a Spark expression over the text of one row, so the rules need no shuffle
and no user functions, and a document's length is bounded only by Spark's own cell size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadroi.llm.columns import SPACES, let, words

SYMBOLS = "#*$%&|<>"
#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "a and are as at be by for from in is it of on that the this to was with",
    "das dem den der des die ein eine ist mit nicht und von zu",
    "au avec de des du en est et la le les par pour que qui sur un une",
    "al como con de del el en es la las los para por que se su un una y",
)


@dataclass(frozen=True)
class Rule:
    """Keep documents whose measure lies between two bounds, both included; None sets no bound."""

    measure: str
    least: float | None = None
    most: float | None = None


#: Measures are defined in `measure`.
RULES = (
    Rule("n_words", 50, None),
    Rule("repeat_word_ratio", None, 0.5),
    Rule("mean_word_length", 2, 15),
    Rule("symbol_word_ratio", None, 0.3),
    Rule("stop_word_ratio", 0.06, None),
    Rule("dup_line_ratio", None, 0.5),
    Rule("upper_ratio", None, 0.5),
)


def _position_mask(tokens: Column) -> Column:
    """As many low bits as the number of words needs."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(tokens))).cast("int")) - 1


def _windows(tokens: Column) -> Column:
    """Three-word windows in the order of their hashes, the lowest bits of which give way to the position."""
    word = lambda i: F.get(tokens, i)
    keyed = lambda mask: F.transform(
        F.sequence(F.lit(0), F.size(tokens) - 3),
        lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2)).bitwiseAND(mask).bitwiseOR(i.cast("long")),
    )
    return F.when(F.size(tokens) >= 3, F.sort_array(let((1 << 62) - 1 - _position_mask(tokens), keyed)))


def _repeated_words(tokens: Column, windows: Column) -> Column:
    """How many words stand in three-word windows that occur twice or more.

    Equal windows are neighbours after sorting; their words are compared, so a hash
    collision doesn't count as a repetition.  The positions of repeated windows then say
    how many words they cover together.
    """
    word = lambda i: F.get(tokens, i.cast("int"))

    def equal(mask: Column) -> Callable[[Column, Column], Column]:
        at = lambda x, k: word(x.bitwiseAND(mask) + k)
        return lambda x, y: (at(x, 0) == at(y, 0)) & (at(x, 1) == at(y, 1)) & (at(x, 2) == at(y, 2))

    def next_to(keyed: Column, alike: Callable[[Column, Column], Column]) -> Column:
        return F.filter(keyed, lambda x, i: alike(x, F.get(keyed, i + 1)) | alike(F.get(keyed, i - 1), x))

    def covered(mask: Column) -> Column:
        close = next_to(windows, lambda x, y: y - x <= mask)
        places = let(close, lambda k: F.sort_array(F.transform(next_to(k, equal(mask)), lambda x: x.bitwiseAND(mask))))
        none = F.struct(F.lit(0).cast("long").alias("covered"), F.lit(-3).cast("long").alias("last"))
        add = lambda a, p: F.struct((a["covered"] + F.least(F.lit(3), p - a["last"])).alias("covered"), p.alias("last"))
        return F.aggregate(places, none, add, lambda a: a["covered"])

    return F.coalesce(let(_position_mask(tokens), covered), F.lit(0))


def measure(docs: DataFrame, text: str = "text", prefix: str = "") -> DataFrame:
    """Add the measures of each document's whole text, their names after the prefix.

    Counts: n_words; word_chars (code points in words); n_symbols; n_dup_lines (lines with
    a word that equal an earlier line); n_repeat_words (words in three-word windows found
    twice or more, first occurrences included); n_lines (lines with a word); n_stop_words;
    n_upper (capital letters).  Ratios follow from them; without words they are null.
    A null text counts as an empty one.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    stops = sorted({w for line in STOP_WORDS for w in line.split()})
    without = lambda chars: F.length(whole) - F.length(F.translate(whole, chars, ""))
    long = lambda **columns: [v.cast("long").alias(k) for k, v in columns.items()]
    of_lines = lambda x: F.struct(*long(n_lines=F.size(x), n_dup_lines=F.size(x) - F.size(F.array_distinct(x))))
    filled = F.filter(F.split(whole, "\n"), lambda x: F.btrim(x, F.lit(SPACES)) != "")
    tokens, windows = F.col("__words"), F.col("__windows")
    counts = {
        "n_words": F.size(tokens).cast("long"),
        "n_repeat_words": _repeated_words(tokens, windows).cast("long"),
        "n_stop_words": F.size(F.filter(tokens, lambda x: F.lower(x).isin(stops))).cast("long"),
        **{k: F.col(f"__of_lines.{k}") for k in ("n_lines", "n_dup_lines")},
        "word_chars": F.length(F.translate(whole, SPACES, "")).cast("long"),
        "n_symbols": without(SYMBOLS).cast("long"),
        "n_upper": F.length(F.regexp_replace(whole, r"\P{Lu}+", "")).cast("long"),
    }
    held = docs.withColumns({"__words": words(F.col(text)), "__of_lines": let(filled, of_lines)})
    held = held.withColumn("__windows", _windows(tokens))
    out = held.withColumns({prefix + k: v for k, v in counts.items()}).drop("__words", "__windows", "__of_lines")
    of = lambda k: F.col(prefix + k)
    per = lambda k, total: F.try_divide(of(k), of(total))
    ratios = {
        "mean_word_length": per("word_chars", "n_words"),
        "symbol_word_ratio": per("n_symbols", "n_words"),
        "repeat_word_ratio": per("n_repeat_words", "n_words"),
        "stop_word_ratio": per("n_stop_words", "n_words"),
        "dup_line_ratio": per("n_dup_lines", "n_lines"),
        "upper_ratio": per("n_upper", "word_chars"),
    }
    return out.withColumns({prefix + k: v for k, v in ratios.items()})


def passes(rules: tuple[Rule, ...] = RULES, prefix: str = "") -> Column:
    """True where every rule holds; a measure that is null fails its rule."""
    bounds = [
        F.col(prefix + r.measure) >= r.least if side else F.col(prefix + r.measure) <= r.most
        for r in rules
        for side in (True, False)
        if (r.least if side else r.most) is not None
    ]
    return reduce(lambda a, b: a & b, [F.coalesce(b, F.lit(False)) for b in bounds], F.lit(True))


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that pass every rule, with their own columns only."""
    # Spark would move the filter below the measures and work them out there once for every
    # mention.  It doesn't where the verdict holds a function that isn't deterministic.
    verdict = passes(rules, "__rule_") & (F.monotonically_increasing_id() >= 0)
    judged = measure(docs, prefix="__rule_").withColumn("__passes", verdict)
    return judged.filter("__passes").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of each document.

    base_failed marks texts of fewer than 50 words, or with more than half of their words
    in repeated three-word windows; kept is the verdict of the whole table of rules.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return measure(docs).select(
        "doc_id", *measures, failed.alias("base_failed"), (~failed & passes()).alias("kept"),
        "stop_word_ratio", "upper_ratio", "symbol_word_ratio",
    )
