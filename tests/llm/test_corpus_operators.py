"""Operators on whole corpora: exact properties and brute force, on made-up rows."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from leadroi.llm import near_duplicates, packing, sharding


def test_shards_are_even_gapless_and_keep_every_row(odd_texts):
    rows = odd_texts.select("doc_id", "shard", "n_words").union(odd_texts.select("doc_id", "shard", "n_words"))
    out = sharding.shuffle_into_shards(rows, 4).collect()
    assert sorted(r.doc_id for r in out) == sorted(2 * [r.doc_id for r in odd_texts.collect()])
    slots = {}
    for r in out:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [4, 4, 5, 5]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shuffle_into_shards(rows.limit(0), 4).count() == 0


def test_matrix_draws_follow_the_hypergeometric_law(spark):
    long = lambda x: F.lit(x).cast("long")
    drawn = spark.range(20000).select(sharding._hypergeometric(long(7), long(3), long(4), F.col("id")).alias("x"))
    counts = {r.x: r["count"] for r in drawn.groupBy("x").count().collect()}
    for x, ways in enumerate((1, 12, 18, 4)):
        assert abs(counts[x] / 20000 - ways / 35) < 0.02


def test_matrix_rows_and_columns_add_up(spark):
    parts = spark.range(700).select(F.col("id").alias("part"), (F.col("id") % 9).alias("rows"))
    dealt = {r.part: r.dealt for r in sharding.communication_matrix(parts, 5, 1).collect()}
    assert all(sum(d) == part % 9 for part, d in dealt.items())
    totals = np.array(list(dealt.values())).sum(0)
    assert totals.max() - totals.min() <= 1


def test_packing_is_whole_gapless_and_tight(odd_texts, tokenizers_dir):
    out = packing.pack_documents(odd_texts, f"{tokenizers_dir}/word_bpe_49k.json", capacity=64).collect()
    tokenizer = packing.WordIds(f"{tokenizers_dir}/word_bpe_49k.json").tokenizer
    for row in odd_texts.filter("doc_id < 8").collect():
        pieces = sorted((r.piece, bytes(r.ids)) for r in out if r.doc_id == row.doc_id)
        ids = np.frombuffer(b"".join(p for _, p in pieces), "<u4").tolist()
        assert ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [packing.END]
    places = {}
    for r in out:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for spans in places.values():
        spans.sort()
        assert spans[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(spans, spans[1:]))
        assert sum(n for _, n in spans) <= 64
    assert len(places) <= 1 + sum(r.length for r in out) / 60


def test_long_texts_are_packed_in_several_groups(spark, tokenizers_dir):
    docs = spark.createDataFrame([(None, "one two three " * 500), (2**60 + 1, "four five " * 500)], "doc_id long, text string")
    pieces = packing.token_pieces(docs, f"{tokenizers_dir}/word_bpe_49k.json", 8)
    out = packing.pack(pieces, 8, group_pieces=100).collect()
    assert sum(r.length for r in out) == 2502 and {r.doc_id for r in out} == {None, 2**60 + 1}
    assert len({r.sequence_id >> 32 for r in out}) == 1 + len(out) // 100
    assert all(len(r.ids) == 4 * r.length for r in out)


def test_two_pieces_replace_one_that_fits_worse():
    bins, offsets = packing.best_two_fit(np.array([60, 30, 25, 15]), 100)
    assert bins.tolist() == [0, 1, 0, 0] and sorted(offsets[[0, 2, 3]].tolist()) in ([0, 60, 75], [0, 60, 85])


@pytest.mark.parametrize("block_shingles, block_texts", [(1_000_000, 1024), (1_000_000, 3), (150, 1024)])
def test_near_duplicate_groups_equal_brute_force(spark, monkeypatch, block_shingles, block_texts):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", block_shingles)
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", block_texts)
    rng = np.random.default_rng(2)
    words = np.array([f"w{i}" for i in range(300)])
    texts = []
    for _ in range(12):
        base = rng.choice(words, 60)
        # The first text has many copies that are about as similar as links have to be.
        for edits in (0, 0, 1, 2, 4, 6) if texts else [0] * 3 + [4, 5, 6] * 15:
            copy = base.copy()
            copy[rng.integers(0, 60, edits)] = rng.choice(words, edits)
            texts.append(" ".join(copy))
    texts += [None, "", " ", "Alone", "alone", "alone"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append(set(zip(w, w[1:])) if len(w) > 1 else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicate_groups(docs, size=2).collect()}
    assert got == {i: (len(sets[i]), group[i]) for i in range(len(texts))}
    assert near_duplicates.keep_first(docs.limit(0)).count() == 0


def test_rows_without_an_id_and_repeated_rows_are_documents_too(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    big = 2**60 + 1
    rows = [(None, a, 1), (None, b, 2), (7, b, 3), (7, b, 4), (big, c, 5), (3, b, 6), (None, None, 7), (None, "", 8), (7, c + " end", 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(3)
    kept = sorted((r.n, r.doc_id) for r in near_duplicates.keep_first(docs).collect())
    assert kept == [(1, None), (6, 3), (7, None), (8, None), (9, 7)]
    groups = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(groups) == len(rows) and len({r.group_id for r in groups}) == sum(r.kept for r in groups) == 5
    assert sorted(r.component_id or 0 for r in groups) == [0, 0, 0, 3, 3, 3, 3, 7, 7]


def test_pairs_are_given_up_only_when_unlikely():
    for compared in (32, 64, 288):
        least = near_duplicates.least_matches(0.8, compared)
        assert (np.random.default_rng(1).binomial(compared, 0.8, 100_000) < least).sum() <= 10
        assert least > 0.4 * compared


def test_a_tile_ties_its_groups_with_few_links():
    """Texts of one tile, made up: 89 shared words of 111 are over 0.8, 80 of 120 and 60 of 140 are not."""
    rng, hashes = np.random.default_rng(3), near_duplicates.WordHashes()
    factors, offsets = rng.integers(0, 1 << 32, (2, 288), "u4")
    text = lambda n: " ".join([f"w{i}" for i in range(n, 100)] + [f"x{n}.{i}" for i in range(n)])
    rows = []
    for row_id, n in enumerate((0, 40, 20, 11, 0)):
        values = near_duplicates.shingles(text(n), 1, hashes)
        sketch = near_duplicates._signature(values, factors | np.uint32(1), offsets).astype("u1").tobytes()
        rows.append((5, 0, 0, row_id, row_id, 100, sketch, bytes(4 * near_duplicates.BANDS), text(n)))
    tile = pd.DataFrame(rows, columns=["tile", "side", "band", "row_id", "root", "n_shingles", "sketch", "marks", "text"])
    links = lambda tile, percent: pd.concat(near_duplicates._tile_links(1, percent)([tile[:2], tile[2:]])).values.tolist()
    assert links(tile, 80) == [[0, 3], [0, 4]]
    assert links(tile, 81) == [[0, 4]]
    assert links(tile.assign(root=1), 80) == []
    assert links(tile.assign(side=[0, 0, 1, 1, 1]), 80) == [[0, 3], [0, 4]]
    assert links(tile.assign(band=1), 80) == []
