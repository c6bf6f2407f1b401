"""Packing tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into pieces; all others stay whole.  Pieces are
dealt into groups of bounded size, and each group is packed by best-two-fit: fill a sequence
with the longest piece that fits, again and again; then, instead of the last and smallest
piece, take two unpacked ones if together they fill its gap better.  A group wastes about one
part-filled sequence, so thousands of pieces to a group keep the loss small.  Only lengths are
packed; token ids join their places afterwards, so the length of texts doesn't add to a group.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from struct import pack as pack_ids
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadroi.llm.storage import stored

END = 1
#: Pieces to a group, on average.
GROUP_PIECES = 60_000
#: Documents whose ids a task holds at a time.
SLICE = 200
#: Cached words of a tokenizer, and their longest length.
CACHE_WORDS, CACHED_LENGTH = 1_000_000, 48
#: Marks that may follow the letters of a word, and the letters that surely end before them: some later
#: ones, such as a capital I with a dot, end in a mark of their own for the tokenizer.
MARKS, LAST_LETTER = ".,;:!?%&*#$|", "\u012f"


class WordIds(dict):
    """Token ids of words, as little-endian 32-bit numbers, for a tokenizer that drops white space.

    Words between spaces are tokenised independently of each other, and so are letters and the
    marks after them; case doesn't matter.  Each part needs the tokenizer only once, unless it was
    last met long ago: a full cache becomes the older half, which words still in use leave again.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.older: dict[str, bytes] = {}

    def __missing__(self, word: str) -> bytes:
        if (ids := self.older.get(word)) is None:
            ids = self.tokenised(word)
        if len(word) <= CACHED_LENGTH:
            if len(self) >= CACHE_WORDS // 2:
                self.older = dict(self)
                self.clear()
            self[word] = ids
        return ids

    def tokenised(self, word: str) -> bytes:
        letters = word.rstrip(MARKS)
        if word.isascii() and (low := word.lower()) != word and letters.isalpha():
            return self[low]
        if letters != word and letters.isalpha() and max(letters) <= LAST_LETTER:
            return self[letters] + self[word[len(letters) :]]
        ids = self.tokenizer.encode(word, add_special_tokens=False).ids
        return pack_ids(f"<{len(ids)}I", *ids)

    def lowered(self, text: str) -> str:
        """The text with small a to z, where that surely leaves its ids as they are."""
        try:
            # Beyond Latin-1, marks may join capitals and small letters differently.
            low = text.encode("latin-1").lower().decode("latin-1")
        except UnicodeEncodeError:
            return text
        return text if any(token in low for token in self.special) else low

    def encode(self, text: str) -> bytes:
        text = self.lowered(text)
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """The tokenizer's word cache, which tasks of one process hand on."""
    return WordIds(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, keep_ids: bool = True) -> DataFrame:
    """Tokenise whole texts and cut those longer than a sequence.

    A document's ids end with one end mark; a null text counts as an empty one.  Returns doc_id,
    piece, start (ids before the piece), length, ids_crc32 and, if wanted, ids (32-bit
    little-endian numbers).
    """
    schema = "doc_id string, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, end, step = word_ids(tokenizer), np.array([END], "<u4").tobytes(), 4 * capacity
        for batch in (whole.iloc[at : at + SLICE] for whole in batches for at in range(0, len(whole), SLICE)):
            rows = []
            for doc_id, text in zip(batch["doc_id"].array, batch["text"].array):
                ids = (words.encode(text) if isinstance(text, str) else b"") + end
                for at in range(0, len(ids), step):
                    part = ids[at : at + step]
                    row = doc_id, at // step, at // 4, len(part) // 4, crc32(part)
                    rows.append((*row, part) if keep_ids else row)
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])

    # As a string, a doc_id keeps all its digits in pandas when others are null.
    pieces = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(cut, schema)
    return pieces.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece; lengths run from 1 to the capacity."""
    order = np.argsort(lengths, kind="stable")
    left = np.bincount(lengths, minlength=capacity + 1).tolist()
    last = np.cumsum(left).tolist()
    below = list(range(capacity + 1))
    bins, offsets = np.empty(len(lengths), "i8"), np.empty(len(lengths), "i8")

    def longest(most: int) -> int:
        """The longest unpacked length up to `most`, or 0."""
        found = most
        while found and not left[found]:
            found = below[found] if below[found] < found else found - 1
        while most > found:
            below[most], most = found, (below[most] if below[most] < most else most - 1)
        return found

    def pair(gap: int, single: int) -> tuple[int, ...]:
        """Two lengths that fill the gap better than the single one, the fullest ones there are."""
        best, chosen = single, (single,)
        a = single
        while 2 * a > best and best < gap:
            b = longest(min(a, gap - a))
            if b == a and left[a] < 2:
                b = longest(a - 1)
            if b and a + b > best:
                best, chosen = a + b, (a, b)
            a = longest(a - 1)
        return chosen

    packed = sequence = 0
    while packed < len(lengths):
        used = 0
        while (gap := capacity - used) and (fits := longest(gap)):
            final = used and fits < gap and not longest(gap - fits)
            for length in pair(gap, fits) if final else (fits,):
                left[length] -= 1
                last[length] -= 1
                place = order[last[length]]
                bins[place], offsets[place] = sequence, used
                used += length
                packed += 1
        sequence += 1
    return bins, offsets


def pack(pieces: DataFrame, capacity: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add sequence_id and offset (place in the sequence, gapless from 0) to pieces with a length."""
    held = stored(pieces.withColumn("__piece", F.monotonically_increasing_id()))
    groups = 1 + held.count() // group_pieces
    sized = held.select("__piece", "length", F.pmod(F.xxhash64("__piece"), F.lit(groups)).alias("sequence_id"))

    def fill(rows: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = best_two_fit(rows["length"].to_numpy(), capacity)
        return pd.DataFrame({"__piece": rows["__piece"], "sequence_id": rows["sequence_id"] * (1 << 32) + bins, "offset": offsets})

    places = sized.groupBy("sequence_id").applyInPandas(fill, "__piece long, sequence_id long, offset long")
    return held.join(places, "__piece").drop("__piece")


def pack_documents(docs: DataFrame, tokenizer: str | None = None, capacity: int = 4096, keep_ids: bool = True) -> DataFrame:
    """Tokenise documents (doc_id, text) and pack them; one row per piece.

    The tokenizer is a file of the tokenizers library that drops white space; by default
    word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(token_pieces(docs, path, capacity, keep_ids), capacity)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document stands in sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), keep_ids=False)
