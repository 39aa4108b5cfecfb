"""Ids put together from pieces of words equal those of whole texts."""

import os
import random

from tokenizers import Tokenizer

from mrrkit.llm import token_files


def test_pieces_give_the_ids_of_whole_texts(monkeypatch):
    definition = open(token_files.default_tokenizer(), encoding="utf-8").read()
    whole, words = Tokenizer.from_str(definition), token_files.WordTokenizer(definition)
    monkeypatch.setattr(token_files, "MOST_CACHED_WORDS", 500)
    rng = random.Random(1)
    # Made-up texts: control characters, accents to be composed, sigmas, odd blanks, other scripts.
    odd = [0x300, 0x301, 0x3A3, 0x3C3, 0x2003, 0x2028, 0x200B, 0x3000, 0x4E2D, 0x1F600, 0x212B, 0xAC00, 0x1100, 0x1161]
    characters = [chr(c) for c in [*range(1, 0x250), *odd]] + ["'s", "'LL", "'T", "<|endoftext|>", " ", "\n", "the", "THE"] * 12
    for _ in range(5000):
        text = "".join(rng.choices(characters, k=rng.randrange(12)))
        assert words.ids(text).tolist() == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_other_tokenizers_encode_words_whole():
    path = os.path.join(os.path.dirname(token_files.default_tokenizer()), "byte_bpe_50k.json")
    assert token_files.WordTokenizer(open(path, encoding="utf-8").read()).pattern is None
