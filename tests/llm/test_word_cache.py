"""Token ids from cached words equal the tokenizer's own."""

import os

import pytest

from leadroi.llm import packing


class Counted:
    """A tokenizer that notes what it is asked for."""

    def __init__(self, tokenizer):
        self.tokenizer, self.asked = tokenizer, []

    def encode(self, text, **options):
        self.asked.append(text)
        return self.tokenizer.encode(text, **options)


@pytest.fixture()
def words():
    found = packing.WordIds(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found.tokenizer = Counted(found.tokenizer)
    return found


def test_words_in_use_outlast_a_full_cache(words, monkeypatch):
    monkeypatch.setattr(packing, "CACHE_WORDS", 8)
    for i in range(40):
        words.encode(f"often {'x' * i}")
    assert words.tokenizer.asked.count("often") == 1
    assert len(words) + len(words.older) <= 8


# Made up for the test: capitals, accents, marks that join letters, and special tokens in either case.
@pytest.mark.parametrize("text", [
    "The CAFÉ's Über-Menü, THE END. Isn't It?!", "J̌ H̱ İstanbul İ K", "a <|endoftext|> b", "A <|ENDOFTEXT|> B",
])
def test_ids_equal_those_of_the_whole_text(words, text):
    want = words.tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
    assert words.encode(text) == b"".join(i.to_bytes(4, "little") for i in want)
