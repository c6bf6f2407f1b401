"""Texts that are one very long word, white space or list of common words; made up."""

import os
import time

import pytest

from leadroi.llm import fingerprints, packing, pseudonyms, token_counts
from pyspark.sql import functions as F


def test_long_white_space_has_the_tokens_of_the_whole(tokenizers_dir):
    encoding = token_counts._encoding(os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken"))[0]
    for space in (" " * 2000, "\n" * 2000, " \n\t\u3000" * 700, " " * 1500 + "\n"):
        for text in (space, f"a{space}b", f"{space}b{space}.", f"a {space}"):
            assert token_counts.token_ids(encoding, text) == encoding.encode_ordinary(text)


def test_a_million_spaces_are_counted(spark, tokenizers_dir):
    docs = spark.createDataFrame([(2**60 + 1, " " * 1_000_000), (None, "a" + "\n" * 300_000 + "b")], "doc_id long, text string")
    counted = token_counts.section_tokens(docs, os.path.join(tokenizers_dir, "byte_bpe_50k.tiktoken"))
    assert {r.doc_id: r.n for r in counted.groupBy("doc_id").agg(F.max("end").alias("n")).collect()} == {2**60 + 1: 1_000_000, None: 300_002}


@pytest.mark.parametrize("text", ["a" * 1_000_000, "a." * 300_000, "7" * 300_000, "the " * 100_000, "the of and " * 30_000 + "end"])
def test_long_runs_take_seconds(spark, text):
    one = spark.createDataFrame([(text,)], "text string")
    start = time.monotonic()
    assert pseudonyms.pseudonymise(one, "k", count="n").first().n == 0
    assert len(one.select(fingerprints.fingerprint(F.col("text")).alias("own")).first().own) > 0
    assert time.monotonic() - start < 30


def test_addresses_side_by_side_are_all_replaced(spark):
    row = pseudonyms.pseudonymise(spark.createDataFrame([("x a@b.example_c@d.example, e@f.example",)], "text string"), "k", count="n").first()
    assert row.n == 3 and row.text.count("@example.invalid") == 3


def test_words_with_marks_keep_the_tokens_of_the_library(tokenizers_dir):
    words = packing.WordIds(os.path.join(tokenizers_dir, "word_bpe_49k.json"))
    letters = [chr(i) for i in range(0x250) if chr(i).isalpha()] + list("\u0928\u093c\u0929\u0958\u1e9e\u01c5")
    for word in [f"x{a}{b}" for a in letters for b in (".", "?!", "%")] + ["YEN\u0130.", "EV\u0130,", "Gr\u00f6\u00dfe,"]:
        ids = words.tokenizer.encode(word, add_special_tokens=False).ids
        assert list(memoryview(words.encode(word)).cast("I")) == ids, word
