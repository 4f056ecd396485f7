import random

import numpy as np
import pyarrow as pa
import pytest

from eventmart.llm import minhash
from eventmart.llm.words import TokenizedTexts, split_text_batches
from tests.llm.corpora import split_words


def test_tokens_match_regex_split_and_hash_without_collisions():
    rng = random.Random(0)
    texts = [
        None,
        "",
        *(
            "".join(rng.choices("aaaaaaaab\0é\u00a0 \n", k=rng.randrange(200)))
            for _ in range(2000)
        ),
    ]
    words = TokenizedTexts(pa.array(texts))
    expected = [split_words(text) for text in texts]
    tokens = words.strings(np.arange(len(words))).to_pylist()
    assert [
        tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])
    ] == expected
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_batches_split_on_text_boundaries():
    batch = pa.record_batch({"text": ["a" * 6, None, "b" * 6, "c" * 50, "d"]})
    assert [len(part) for part in split_text_batches([batch], max_bytes=10)] == [
        3,
        1,
        1,
    ]


@pytest.mark.parametrize("size", [9, 900])
def test_signature_distances_are_binomial_and_within_radius(size):
    n_pairs, shift = 2000, size // 9
    union = np.random.default_rng(size).integers(
        0, 2**64, (n_pairs, size + shift), np.uint64
    )
    left, right = (
        minhash.compute_signatures(
            union[:, i : i + size].ravel(), np.full(n_pairs, size)
        )
        for i in (0, shift)
    )
    symbol_diffs = (left ^ right)[:, :, None] >> minhash.BITS * np.arange(
        minhash.SYMBOLS_PER_CHUNK
    )
    distances = np.count_nonzero(symbol_diffs % (1 << minhash.BITS), axis=(1, 2))
    assert distances.mean() == pytest.approx(0.2 * minhash.SYMBOLS, rel=0.02)
    assert distances.var() == pytest.approx(0.2 * 0.8 * minhash.SYMBOLS, rel=0.15)
    assert distances.max() <= minhash.RADIUS
