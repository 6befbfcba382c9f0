"""Cached encoding gives the ids that the tokenizers library gives for whole texts."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from summcorpus.llm.encoding import Encoder, encoder

# Made-up pieces that meet at every kind of boundary.
PIECES = ["a", "The", "Élan", "ß", "Σας", "é", "12", "³", ".", ",", "...", "'s", "'", "!", "_", " ", "  ", "\n", "\t", " ", "　", "\x1c", "\x01", "́", "中", "😀", "<|endoftext|>", "word.", "word,", "It's."]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_those_of_whole_texts(name):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))

    @settings(max_examples=1500, deadline=None)
    @given(st.lists(st.one_of(st.lists(st.sampled_from(PIECES), max_size=14).map("".join), st.text(max_size=12)), max_size=4))
    def check(texts):
        want = [np.array(e.ids, "<u4").tobytes() for e in plain.encode_batch(texts, add_special_tokens=False)]
        assert encoder(name).encode(texts) == want

    check()
    assert encoder(name).encode([None, ""]) == [b"", b""]


def test_words_are_kept_only_when_they_come_again():
    encode = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    # Made-up texts: words of a single text, and three words that all texts share.
    texts = [" ".join(["alpha beta gamma", *(f"x{i}y{j}" for j in range(20))]) for i in range(300)]
    for at in range(0, 300, 100):
        encode.encode(texts[at : at + 100])
    assert {" beta", " gamma"} <= encode._known.keys()
    assert len(encode._known) < 100
