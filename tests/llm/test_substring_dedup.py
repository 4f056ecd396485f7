import math
import random

import numpy as np
import pyarrow as pa
import pytest

from eventmart.llm.fm_index import FMIndex, WaveletTree
from eventmart.llm.queries import repeated_substrings
from eventmart.llm.substring_dedup import remove_repeated_substrings
from eventmart.llm.words import TokenizedTexts
from tests.llm.corpora import (
    documents,
    sort_rows,
    generate_text,
    run_reference_sql,
    split_words,
)


def brute_force(rows, width):
    rows = [
        (doc_id, math.inf if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    first_seen = {}
    for _, sort_key, words in rows:
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            first_seen[window] = min(sort_key, first_seen.get(window, sort_key))
    for doc_id, sort_key, words in rows:
        starts = [
            i
            for i in range(len(words) - width + 1)
            if first_seen[tuple(words[i : i + width])] < sort_key
        ]
        removed = {start + offset for start in starts for offset in range(width)}
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


def flatten_passages(passages):
    return np.array(sum(passages, []), np.uint32), np.array(
        [len(passage) for passage in passages]
    )


@pytest.mark.parametrize("seed", range(12))
def test_matching_statistics_equal_naive_search(seed):
    rng = random.Random(seed)
    alphabet_size = rng.choice([1, 2, 5, 40])

    def make_passages(count, n_symbols):
        return [
            [rng.randrange(n_symbols) for _ in range(rng.randint(1, 25))]
            for _ in range(count)
        ]

    indexed = make_passages(30, alphabet_size)
    doc_ids = [rng.randrange(10) for _ in range(30)]
    queries = indexed + make_passages(20, alphabet_size + 1)
    query_doc_ids = doc_ids + [rng.randrange(12) for _ in range(20)]
    expected = []
    for query, query_doc_id in zip(queries, query_doc_ids):
        earlier = [
            bytes(passage)
            for passage, doc_id in zip(indexed, doc_ids)
            if doc_id < query_doc_id
        ]
        for i in range(len(query)):
            match_lengths = [
                n
                for n in range(len(query) - i + 1)
                if any(bytes(query[i : i + n]) in e for e in earlier)
            ]
            expected.append(max(match_lengths, default=0))
    index = FMIndex(*flatten_passages(indexed), np.array(doc_ids))
    assert (
        index.matching_statistics(
            *flatten_passages(queries), np.array(query_doc_ids)
        ).tolist()
        == expected
    )


def test_wavelet_tree_ranks_match_stable_sort():
    symbols = np.random.default_rng(0).permutation(
        np.repeat(np.arange(50), 500 // np.arange(1, 51))
    )
    positions = WaveletTree(symbols).sorted_places(symbols, np.arange(len(symbols)))
    assert np.array_equal(np.argsort(positions), np.argsort(symbols, kind="stable"))


@pytest.mark.parametrize(
    ("width", "settings"),
    [(13, {}), (13, {"block_bytes": 9000, "crowd": 3}), (4, {"crowd": 9})],
)
def test_edge_cases_match_brute_force(spark, width, settings):
    shared = generate_text("shared", 60)
    texts = [
        None,
        "",
        " \t\n",
        "one",
        generate_text(0, 12),
        generate_text(0, 13),
        generate_text(0, 14),
    ]
    texts += ["la " * 300, "la " * 40, generate_text(1, 20_000)]
    texts += [
        f"{generate_text(n, n % 9)}\n{shared}\v{generate_text(-n, 7)}"
        for n in range(2, 60)
    ]
    texts += [generate_text(n, 150, vocabulary=2) for n in range(20)]
    texts += [
        generate_text(1, 9000),
        shared.upper(),
        "é\u00a0ü 語 " * 30,
        "é\u00a0ü 語 " * 9,
        f"{generate_text(77, 20)} {generate_text(77, 20)}",
    ]
    rows = [
        *enumerate(texts, start=-3),
        (500, generate_text(500, 30)),
        (500, generate_text(500, 30)),
        (None, shared),
    ]
    result = remove_repeated_substrings(
        documents(spark, rows), width, **settings
    ).collect()
    actual = [(row.doc_id, row.n_words, row.n_removed, row.kept_text) for row in result]
    assert sort_rows(actual) == sort_rows(brute_force(rows, width))
    assert all(
        sum(end - start for start, end in row.removed) == row.n_removed
        for row in result
    )


def test_passage_block_count_exceeds_shard_capacity(spark):
    rows = [(doc_id, generate_text("same", 14)) for doc_id in range(200)]
    result = remove_repeated_substrings(documents(spark, rows), block_bytes=400)
    assert sort_rows(result.drop("removed").collect()) == sort_rows(
        brute_force(rows, 13)
    )


@pytest.mark.parametrize("settings", [{}, {"crowd": 1}])
def test_distinguishes_words_with_colliding_low_hash_bits(spark, settings):
    words = [f"w{i}" for i in range(400_000)]
    low_bits = TokenizedTexts(pa.array(words)).hashes().astype(np.uint32)
    order = np.argsort(low_bits)
    collision_idx = np.flatnonzero(np.diff(low_bits[order]) == 0)[0]
    word_a = words[order[collision_idx]]
    word_b = words[order[collision_idx + 1]]
    rows = list(
        enumerate(
            f"{generate_text(seed, 12)} {word}"
            for seed in range(10)
            for word in (word_a, word_b, word_b)
        )
    )
    result = remove_repeated_substrings(documents(spark, rows), **settings).select(
        "doc_id", "n_removed"
    )
    assert [row.n_removed for row in sorted(result.collect())] == [0, 0, 13] * 10


def test_texts_are_shuffled_once(spark, sample_dir):
    result = repeated_substrings(spark, sample_dir)
    assert sorted(map(tuple, result.collect())) == run_reference_sql(
        sample_dir, "repeated_substrings"
    )
    final_plan = (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert final_plan.count("FileScan parquet") == 1


def test_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []
