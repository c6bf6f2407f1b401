"""Secret scans with linking of credentials that come in several parts.

Labelled values, access key ids and long hexadecimal strings are reported wherever they
stand.  Two further kinds are weak evidence by themselves: strings that look like a secret
key, and endpoints.  Each of them is reported only if a part that completes it lies within
its scope, the characters around it: a key needs an access id or an endpoint, an endpoint
needs an access id, a labelled value or a key.

Everything happens inside a row: candidates are joined to the intervals around them along
their order in the text.  Candidates of one kind don't overlap, so a scope holds a bounded
number of them and the join takes time in proportion to their number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadroi.llm.columns import with_matches, with_replaced

LABELLED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]{24,}"
KEY = r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]*[A-Z])(?=[A-Za-z0-9+/]*[a-z])(?=[A-Za-z0-9+/]*[0-9])[A-Za-z0-9+/]{32,}={0,2}"
#: In a connection string, an endpoint ends where ;NAME= begins the next setting.
ENDPOINT = (
    r"(?:https?|s3|ftp|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://"
    r"(?:[A-Za-z0-9._~:/?#@!$&*+,=%-]++|;(?:(?<=&amp;)|(?![A-Za-z_]+=)))++"
    r"|(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9.])"
)
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "key", "endpoint")
COMPLETES = {"key": ("access", "endpoint"), "endpoint": ("assign", "access", "key")}
#: Characters before and after a weak candidate in which its other parts are looked for.
SCOPE = 200
#: No candidate is shorter than this.
SHORTEST = 7
MASK = "[SECRET]"


PATTERNS = {"assign": LABELLED, "access": ACCESS, "hex": HEX, "key": KEY, "endpoint": ENDPOINT}


def _candidates() -> Column:
    """All candidates by start, then kind: array of (start, rank, end, value)."""
    long_enough = {
        "assign": lambda m: F.length(F.regexp_extract(m["value"], LABELLED, 2)) >= 6,
        "access": lambda m: F.length(m["value"]) >= 20,
    }

    def ranked(rank: int, kind: str) -> Column:
        found = F.col(f"__{kind}")
        found = F.filter(found, long_enough[kind]) if kind in long_enough else found
        return F.transform(
            found,
            lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), m["value"].alias("value")),
        )

    return F.sort_array(F.concat(*[ranked(i, kind) for i, kind in enumerate(KINDS)]))


def _linked(candidates: Column) -> Column:
    """The candidates without the weak ones that no other part completes."""
    reach = len(KINDS) * (SCOPE // SHORTEST + 2)

    def completed(x: Column, i: Column) -> Column:
        near = F.slice(candidates, F.greatest(i + 1 - reach, F.lit(1)), F.lit(2 * reach + 1))
        inside = lambda y: (y["end"] > x["start"] - SCOPE) & (y["start"] < x["end"] + SCOPE)
        apart = lambda y: (y["end"] <= x["start"]) | (y["start"] >= x["end"])
        wanted = F.lit(False)
        for weak, parts in COMPLETES.items():
            ranks = [KINDS.index(p) for p in parts]
            wanted = wanted | (
                (x["rank"] == KINDS.index(weak)) & F.exists(near, lambda y: y["rank"].isin(ranks) & inside(y) & apart(y))
            )
        return (x["rank"] < KINDS.index("key")) | wanted

    return F.filter(candidates, completed)


def _with_candidates(docs: DataFrame, name: str, text: str) -> DataFrame:
    """Add the secrets in each text, and all candidates as __all."""
    signs = "|".join(f"(?:{p})" for p in (LABELLED, ACCESS, HEX, KEY))
    scanned = docs.withColumn("__scanned", F.when(F.col(f"`{text}`").rlike(signs), F.col(f"`{text}`")).otherwise(""))
    found = with_matches(scanned, "__scanned", {f"__{k}": p for k, p in PATTERNS.items()}).withColumn("__all", _candidates())
    return found.withColumn(name, _linked(F.col("__all"))).drop("__scanned", *[f"__{k}" for k in KINDS])


def with_secrets(docs: DataFrame, name: str, text: str = "text") -> DataFrame:
    """Add the secrets in each text: array of (start, rank, end, value), rank being the place in KINDS.

    A null text has none.  Texts without a sign of a secret are read once and no further.
    """
    return _with_candidates(docs, name, text).drop("__all")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns, with every secret in the text column replaced by a mask.

    Secrets that overlap get one mask together.  A weak part that was linked somewhere in a
    text is masked wherever it stands there.
    """
    weak = lambda x: x["rank"] >= KINDS.index("key")
    held = _with_candidates(docs, "__spans", text)
    held = held.withColumn("__values", F.transform(F.filter("__spans", weak), lambda x: x["value"]))
    held = held.withColumn("__spans", F.filter("__all", lambda x: ~weak(x) | F.array_contains("__values", x["value"])))
    whole = with_replaced(held, "__clean", text, "__spans", MASK)
    return whole.select(*[F.col("__clean").alias(c) if c == text else F.col(f"`{c}`") for c in docs.columns])


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and positions of the secrets in each document."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    spans = F.col("found")
    names = F.array(*[F.lit(k) for k in KINDS])
    shown = lambda xs: F.array_join(F.transform(xs, lambda x: F.concat_ws(":", F.get(names, x["rank"]), x["start"], x["end"])), ",")
    of_kind = lambda k: F.size(F.filter(spans, lambda x: x["rank"] == KINDS.index(k))).cast("long")
    base = F.filter(spans, lambda x: x["rank"] < KINDS.index("key"))
    return with_secrets(docs, "found").select(
        "doc_id",
        *[of_kind(k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(shown(base).cast("binary"), 256).alias("base_sha256"),
        shown(spans).alias("spans"),
    )
