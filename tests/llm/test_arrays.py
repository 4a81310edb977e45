from __future__ import annotations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tallyward.llm.arrays import UnicodeTokenizer, tokenize_whitespace


@given(st.lists(st.text("aAb\0é \n\x1c", max_size=60), min_size=1, max_size=5))
def test_token_hashes_match_iff_lowercased_words_match(texts):
    encoded = [text.encode() for text in texts]
    tokens = tokenize_whitespace(encoded)
    words = [word for text in encoded for word in text.lower().split()]
    assert np.diff(tokens.offsets).tolist() == [len(text.split()) for text in encoded]
    assert (
        len(set(zip(words, tokens.hashes)))
        == len(set(words))
        == len(set(tokens.hashes))
    )


def test_long_token_hash_depends_on_all_bytes_and_their_order():
    prefix = b"x" * 100_000
    suffixes = [b"", b"y", b"z", b"aaaaaaaabbbbbbbb", b"bbbbbbbbaaaaaaaa"]
    assert len(
        set(tokenize_whitespace([prefix + suffix for suffix in suffixes]).hashes)
    ) == len(suffixes)


def test_unicode_tokenizer_folds_case_and_splits_unspaced_scripts():
    text = "Ação, AÇÃO…\u00a0漢字 x2"
    tokens = UnicodeTokenizer(keep_punctuation=True).split([text.encode(), b""])
    assert [
        text[start:end] for start, end in zip(tokens.starts, tokens.ends)
    ] == "Ação , AÇÃO … 漢 字 x2".split()
    assert tokens.hashes[0] == tokens.hashes[2] and tokens.offsets.tolist() == [0, 7, 7]
