import os

import pytest


@pytest.fixture(scope="session")
def odd_texts(spark):
    """Made-up rows: nulls, blanks, repeats, a long text, and columns with names that operators use."""
    common = "the cat and the dog of the house went to a river in the night with all of their friends " * 6
    rows = [
        (1, common, "x", 5), (2, common, None, None), (3, None, "x", 1), (4, "", "y", 2), (5, " \n\t ", "y", 3),
        (6, "word", "z", 4), (7, "ö😀 ñ\n\nline " * 40, "z", 6), (8, "one two three " * 4000, None, 7), (8, "one two three " * 4000, None, 7),
    ]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, n_words int")


@pytest.fixture(scope="session")
def tokenizers_dir():
    return os.environ["TOKENIZER_DIR"]
