"""Token counts of the sections of documents, from one encoding of each whole document.

Encoding sections one by one gives other tokens than the document has.  Here the whole text is
encoded once, and each token is joined to the section in which its span lies.  A token over
a boundary counts for one section only, by the chosen rule, so sections add up to the document.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space that the pattern takes as one piece, up to the character before the next word.  The tokenizer's
#: own search for very long pieces of it runs out of memory.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")
#: Where a token over a boundary counts: with its first byte, its last, or the larger part (the first if equal).
RULES = ("first", "last", "most")


@cache
def _encoding(path: str) -> tuple:
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, "i8")
    sizes[list(ranks.values())] = [len(token) for token in ranks]
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}), sizes


def token_ids(encoding, text: str) -> list[int]:
    """The tokens of a whole text, with very long white space encoded apart."""
    out, done = [], 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        out += encoding.encode_ordinary(text[done : space.start()])
        out += encoding._encode_single_piece(text[space.start() : end])
        done = end
    return out + encoding.encode_ordinary(text[done:])


def allocate(ends: np.ndarray, bounds: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each section, and how many of them lie over a boundary.

    Both arrays hold ends, of consecutive tokens and of consecutive sections.
    """
    starts = np.concatenate([[0], ends[:-1]])
    first = np.searchsorted(bounds, starts, "right")
    last = np.searchsorted(bounds, ends - 1, "right")
    owner = {"first": first, "last": last}.get(rule)
    if owner is None:
        owner = first.copy()
        for i in np.flatnonzero(last > first):
            cuts = np.concatenate([[starts[i]], bounds[first[i] : last[i]], [ends[i]]])
            owner[i] += np.argmax(np.diff(cuts))
    n = len(bounds)
    return np.bincount(owner, minlength=n), np.bincount(owner[last > first], minlength=n)


def section_tokens(docs: DataFrame, ranks: str, rule: str = "first") -> DataFrame:
    """Tokens of each line of each document (doc_id, text).

    Returns doc_id, section (from 0), start and end (code points; a line's break belongs to it),
    n_tokens and n_crossing (those of them that reach into another line).  A null or empty text has
    one empty section without tokens.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    names = ["doc_id", "section", "start", "end", "n_tokens", "n_crossing"]

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding, sizes = _encoding(ranks)
        for batch in batches:
            parts = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"].array):
                if not isinstance(text, str) or not text:
                    parts.append((doc_id, *(np.zeros(1, "i8"),) * 5))
                    continue
                raw = np.frombuffer(text.encode(), "u1")
                bounds = np.flatnonzero(raw == 10) + 1
                if not len(bounds) or bounds[-1] < len(raw):
                    bounds = np.append(bounds, len(raw))
                tokens = np.array(token_ids(encoding, text), "i8")
                counts, crossing = allocate(np.cumsum(sizes[tokens]), bounds, rule)
                chars = np.cumsum((raw & 0xC0) != 0x80)[bounds - 1]
                parts.append((doc_id, np.arange(len(bounds)), np.concatenate([[0], chars[:-1]]), chars, counts, crossing))
            if parts:
                ids = pd.array([p[0] for p in parts], "string").repeat([len(p[1]) for p in parts])
                yield pd.DataFrame({"doc_id": ids} | {k: np.concatenate([p[i] for p in parts]) for i, k in enumerate(names) if i})

    # As a string, a doc_id keeps all its digits in pandas when others are null.
    schema = "doc_id string, " + ", ".join(f"`{k}` long" for k in names[1:])
    counted = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(count, schema)
    return counted.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def document_section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of each line of each document; a token over a line's end counts for the line it begins in."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return section_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
