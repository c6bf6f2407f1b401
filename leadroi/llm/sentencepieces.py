"""SentencePiece encoding and decoding, with giant documents encoded in parallel chunks.

A sequence of pieces is what byte-pair encoding gives for a text exactly if each piece and each
pair of neighbours encodes to itself.  Encoding is therefore a best path over (end of piece,
piece), in which a pair that encodes to itself scores 0 and any other minus infinity, and just
one path to the end of the text has a score of 0.

Giant documents are cut into chunks.  Each chunk yields a transfer matrix from the pieces that
may reach into it to those that may reach out of it; only its finite entries are kept.  Matrices
combine associatively, in the algebra of maximum and sum, which tells every chunk where the path
enters and leaves.  Then each chunk is traced back on its own.  Where a word begins, every path
has a break, so chunks walk only through the parts of words at their ends.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadroi.llm.storage import stored

#: Code points from which a document is giant, and those of a chunk.
GIANT, CHUNK = 65_536, 16_384
#: Documents whose ids a task holds as Python numbers at a time.
SLICE = 200
SPACE = "▁"
#: A state is (end of the last piece, that piece); this one stands before the first piece.
START = (0, "")


class Pieces:
    """A byte-pair model's view of text that has its word marks already."""

    def __init__(self, path: str):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        with open(path, "rb") as file:
            model = file.read()
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        self.whole = sentencepiece.SentencePieceProcessor(model_proto=model)
        proto.normalizer_spec.add_dummy_prefix = False
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.vocabulary = {p.piece for p in proto.pieces if p.type == p.NORMAL}
        self.longest = max(map(len, self.vocabulary))
        self.fits = cache(self._fits)

    def _fits(self, left: str, right: str) -> bool:
        """Whether two pieces can be neighbours."""
        if right[0] == SPACE and left[-1:] != SPACE:
            return True
        apart = self.plain.encode(left) + self.plain.encode(right) if left else self.plain.encode(right)
        return self.plain.encode(left + right) == apart and (len(right) == 1 or len(self.plain.encode(right)) == 1)

    def walk(self, text: str, start: tuple[int, str], stop: int) -> dict[int, tuple[str, int]]:
        """For each place that a path from a state can reach, its last piece and where that begins.

        Pieces begin before `stop`.
        """
        reached = {start[0]: (start[1], -1)}
        for end in range(start[0] + 1, min(len(text), stop + self.longest - 1) + 1):
            for begin in range(max(start[0], end - self.longest), min(end, stop)):
                piece = text[begin:end]
                if begin in reached and (end - begin == 1 or piece in self.vocabulary) and self.fits(reached[begin][0], piece):
                    reached[end] = piece, begin
                    break
        return reached

    def word_start(self, text: str, low: int, high: int, last: bool = False) -> int:
        """A place in a range where a word begins, or -1."""
        places = range(high - 1, low - 1, -1) if last else range(low, high)
        return next((i for i in places if i and text[i] == SPACE and text[i - 1] != SPACE), -1)

    def entries(self, text: str, at: int) -> list[tuple[int, str]]:
        """States in which a path can pass a place: pieces that begin before it and end there or later."""
        spans = ((b, e) for b in range(max(0, at - self.longest), at) for e in range(at, min(len(text), b + self.longest) + 1))
        return [(e, text[b:e]) for b, e in spans if e - b == 1 or text[b:e] in self.vocabulary]

    def transfer(self, text: str, low: int, high: int) -> list[tuple[tuple[int, str], tuple[int, str]]]:
        """Finite entries of a chunk's matrix: states before it and after it that a path connects."""
        starts = self.entries(text, low) if low else [START]
        first, last = self.word_start(text, low, high), self.word_start(text, low, high, last=True)

        def exits(state: tuple[int, str], at: int) -> list[tuple[int, str]]:
            found = self.walk(text, state, at)
            return [(end, piece) for end, (piece, begin) in found.items() if end >= at > begin]

        if first < 0:
            return [(a, b) for a in starts for b in exits(a, high)]
        inward = [a for a in starts if a[0] == first or a[0] < first and first in self.walk(text, a, first)]
        return [(a, b) for a in inward for b in exits((last, ""), high)]

    def trace(self, text: str, low: int, high: int, enter: tuple[int, str], leave: tuple[int, str]) -> list[int]:
        """Ids of the pieces that begin in a chunk, given the states before and after it."""

        def back(start: tuple[int, str], end: int, stop: int) -> list[int]:
            reached, pieces = self.walk(text, start, stop), []
            while end > start[0]:
                piece, end = reached[end]
                pieces.append(piece)
            return [i for piece in reversed(pieces) for i in self.plain.encode(piece)]

        first, last = self.word_start(text, low, high), self.word_start(text, low, high, last=True)
        if first < 0 or enter[0] > first:
            return back(enter, leave[0], high)
        return back(enter, first, first) + self.plain.encode(text[first:last]) + back((last, ""), leave[0], high)


def combine(a: list, b: list) -> list:
    """The product of two transfer matrices: states that a path connects through both."""
    onward: dict = {}
    for middle, end in b:
        onward.setdefault(middle, set()).add(end)
    return sorted({(start, end) for start, middle in a for end in onward.get(middle, ())})


@cache
def _pieces(path: str) -> Pieces:
    return Pieces(path)


def _marked(text: str) -> str:
    return SPACE + text.replace(" ", SPACE)


def encode(docs: DataFrame, model: str, giant_size: int = GIANT, chunk: int = CHUNK) -> DataFrame:
    """(doc_id, giant, part, ids) of each document (doc_id, text), as the model encodes its whole text.

    Giant documents have a row for each chunk; their parts in order make up the encoding.  `giant`
    tells them apart, also if their doc_id is null or repeated; it is null for all others.  A null
    text counts as an empty one.
    """
    id_type = docs.schema["doc_id"].dataType
    # As a string, a doc_id keeps all its digits in pandas when others are null.
    docs = docs.select(F.col("doc_id").cast("string"), F.coalesce("text", F.lit("")).alias("text"))
    giant = F.length("text") >= giant_size

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SLICE):
                rows = batch.iloc[at : at + SLICE]
                ids = _pieces(model).whole.encode(rows["text"].tolist(), num_threads=1)
                yield pd.DataFrame({"doc_id": rows["doc_id"], "giant": None, "part": 0, "ids": ids})

    # A chunk carries as many characters around it as a piece can have.
    margin = 64
    parts = stored(docs.filter(giant).withColumn("giant", F.monotonically_increasing_id())).withColumn("text", F.concat(F.lit(SPACE), F.translate("text", " ", SPACE)))
    parts = parts.withColumn("size", F.length("text"))
    parts = parts.select("doc_id", "giant", "text", "size", F.explode(F.sequence(F.lit(0), F.floor((F.col("size") - 1) / chunk).cast("int"))).alias("part"))
    begin = F.greatest(F.lit(0), F.col("part") * chunk - margin)
    parts = parts.select(
        "doc_id", "giant", "part", "size", begin.alias("shift"), F.substring("text", begin + 1, F.lit(chunk + 2 * margin)).alias("text")
    )

    def bounds(row) -> tuple[int, int]:
        low = row.part * chunk - row.shift
        return low, min(low + chunk, row.size - row.shift)

    def matrices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples():
                for (a, p), (b, q) in _pieces(model).transfer(row.text, *bounds(row)):
                    rows.append((row.giant, row.part, a + row.shift, p, b + row.shift, q))
            yield pd.DataFrame(rows, columns=["giant", "part", "a", "p", "b", "q"])

    def resolve(rows: pd.DataFrame) -> pd.DataFrame:
        """Where the one path through all chunks enters and leaves each of them."""
        steps = [[((r.a, r.p), (r.b, r.q)) for r in part.itertuples()] for _, part in rows.groupby("part")]
        before = [steps[0]]
        for step in steps[1:]:
            before.append(combine(before[-1], step))
        leave, out = max(end for _, end in before[-1]), []
        for i in range(len(steps) - 1, -1, -1):
            reachable = {end for _, end in before[i - 1]} if i else {START}
            enter = next(a for a, b in steps[i] if b == leave and a in reachable)
            out.append((rows["giant"].iloc[0], i, *enter, *leave))
            leave = enter
        return pd.DataFrame(out, columns=["giant", "part", "a", "p", "b", "q"])

    def trace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ids = [
                _pieces(model).trace(r.text, *bounds(r), (r.a - r.shift, r.p), (r.b - r.shift, r.q)) for r in batch.itertuples()
            ]
            yield batch[["doc_id", "giant", "part"]].assign(ids=ids)

    states = "giant long, part int, a long, p string, b long, q string"
    ends = parts.mapInPandas(matrices, states).groupBy("giant").applyInPandas(resolve, states)
    encoded = "doc_id string, giant long, part int, ids array<int>"
    traced = parts.join(ends, ["giant", "part"]).mapInPandas(trace, encoded)
    both = docs.filter(~giant).mapInPandas(whole, encoded).unionByName(traced)
    return both.withColumn("doc_id", F.col("doc_id").cast(id_type))


def decode(encoded: DataFrame, model: str) -> DataFrame:
    """Add the text of each row's ids; the parts of a document, in order, make up its text.

    The word mark of the model, where a text has it as a character, comes back as a space.
    """

    @F.pandas_udf("string")
    def text(ids: pd.Series, part: pd.Series) -> pd.Series:
        pieces = _pieces(model)
        return pd.Series([(pieces.plain if k else pieces.whole).decode(x.tolist()) for k, x in zip(part, ids)], dtype=object)

    return encoded.withColumn("text", text("ids", "part"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Ids of every document's text, and the text that they decode to."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = decode(encode(spark.read.parquet(f"{folder}/documents.parquet"), model), model)
    return encoded.select("doc_id", "giant", "part", F.size("ids").cast("long").alias("n_tokens"), "ids", "text")
