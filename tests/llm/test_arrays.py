import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from salesflow.llm.arrays import TokenizedTexts, slice_batches
from salesflow.llm.columns import NORMALIZED_WORD_PATTERN, WHITESPACE_WORD_PATTERN
from tests.llm.corpus import bare_words, lower, spaced_words


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAb \n.\x00é😀", max_size=30), max_size=6))
def test_tokens_and_hashes_match_reference_tokenizers(texts):
    for pattern, tokenize in (
        (WHITESPACE_WORD_PATTERN, spaced_words),
        (NORMALIZED_WORD_PATTERN, bare_words),
    ):
        tokenized = TokenizedTexts(pa.array(texts, pa.string()), pattern)
        expected = [tokenize(lower(text)) for text in texts]
        flat_words = [word.encode() for words in expected for word in words]
        assert tokenized.counts.tolist() == [len(words) for words in expected]
        assert tokenized.spellings(np.arange(len(flat_words))).to_pylist() == flat_words
        hashes = tokenized.hashes().tolist()
        assert (
            len(set(zip(flat_words, hashes)))
            == len(set(flat_words))
            == len(set(hashes))
        )


def test_slice_batches_respects_limits_and_preserves_rows():
    texts = ["aaaa", None, "bbbbbb", "c" * 50, "", "d", "e", "f", "g"]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], "text", 10, 3)
    ]
    assert slices == [texts[:3], texts[3:4], texts[4:7], texts[7:]]
