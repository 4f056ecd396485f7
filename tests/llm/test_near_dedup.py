import itertools
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventmart.llm import minhash
from eventmart.llm.hamming_join import find_near_pairs, find_shared_buckets
from eventmart.llm.near_dedup import cluster_near_duplicates
from eventmart.llm.queries import near_duplicates
from eventmart.operators.frames import from_rows
from tests.llm.corpora import (
    ascii_lower,
    documents,
    sort_rows,
    generate_text,
    read_sample_rows,
    split_words,
)


def brute_force(rows, width):
    shingle_sets = []
    for _, text in rows:
        words = split_words(ascii_lower(text))
        shingle_sets.append(
            {
                hash(tuple(words[i : i + width]))
                for i in range(max(len(words) - width + 1, bool(words)))
            }
        )
    clusters = defaultdict(set)
    for ((left_id, _), left), ((right_id, _), right) in itertools.combinations(
        zip(rows, shingle_sets), 2
    ):
        is_candidate = (
            left
            and None not in (left_id, right_id)
            and 0.8 <= len(right) / len(left) <= 1.25
        )
        if is_candidate and 100 * (overlap := len(left & right)) >= 80 * (
            len(left) + len(right) - overlap
        ):
            merged = clusters[left_id] | clusters[right_id] | {left_id, right_id}
            clusters.update(dict.fromkeys(merged, merged))
    cluster_ids = [min(clusters[doc_id], default=doc_id) for doc_id, _ in rows]
    return [
        (doc_id, len(shingles), cluster_id, cluster_id == doc_id)
        for (doc_id, _), shingles, cluster_id in zip(rows, shingle_sets, cluster_ids)
    ]


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def make_edge_case_rows():
    base = generate_text("base", 120)
    chain = [generate_text("chain", 200)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 4, step))
    texts = [
        None,
        None,
        "",
        " \n",
        "One",
        "one",
        "a b",
        "A\tB",
        "É x",
        "é x",
        generate_text(1, 30_000),
        generate_text(1, 29_000),
    ]
    texts += [
        generate_text(2, 11),
        generate_text(2, 13),
        generate_text(3, 10),
        generate_text(3, 12),
        *chain,
        *[base] * 20,
    ]
    texts += [apply_random_edits(base, 1 + seed % 6, seed) for seed in range(120)]
    random.Random(0).shuffle(texts)
    return [
        *enumerate(texts, start=-5),
        (900, generate_text(9, 50)),
        (900, generate_text(9, 50)),
        (None, base),
    ]


def test_edge_cases_match_brute_force(spark):
    rows = make_edge_case_rows()
    assert sort_rows(
        cluster_near_duplicates(documents(spark, rows), 4).collect()
    ) == sort_rows(brute_force(rows, 4))


def test_small_tile_and_cell_sizes_match_brute_force(spark, as_if_huge):
    rows = make_edge_case_rows()
    result = cluster_near_duplicates(
        documents(spark, rows), slice_rows=15, cell_shingles=4000
    )
    assert sort_rows(result.collect()) == sort_rows(brute_force(rows, 5))


def test_compares_all_texts_for_duplicate_ids(spark):
    text_a, text_b, text_c, text_d = (generate_text(seed, 200) for seed in range(4))
    rows = [
        (1, text_c),
        (2, text_d),
        (5, text_a),
        (5, text_b),
        (6, apply_random_edits(text_a, 1, 0)),
        (7, apply_random_edits(text_b, 1, 0)),
    ]
    rows += [
        (8, text_c),
        (8, text_d),
        (8, None),
        (9, generate_text(9, 20)),
        (9, generate_text(10, 20)),
    ]
    rows += [(10, apply_random_edits(text_b, 2, 1))] * 40
    assert sort_rows(
        cluster_near_duplicates(documents(spark, rows)).collect()
    ) == sort_rows(brute_force(rows, 5))


def test_sample_matches_brute_force(spark, sample_dir):
    expected = brute_force(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 4
    )
    assert sort_rows(near_duplicates(spark, sample_dir).collect()) == sort_rows(
        expected
    )


def test_hamming_join_returns_each_pair_within_radius_once(spark):
    rng = np.random.default_rng(0)
    symbols = np.tile(rng.integers(0, 2048, minhash.SYMBOLS), (60, 1))
    for row in symbols[3:]:
        row[
            rng.choice(minhash.SYMBOLS, rng.integers(0, 50), replace=False)
        ] += rng.integers(1, 2048)
    # Worst case for the index: mismatches spread evenly across chunks, just inside and just outside the radius.
    mismatch_indices = (
        np.arange(minhash.SYMBOLS).reshape(minhash.CHUNKS, -1)[:, 1:3].ravel()
    )
    symbols[1, mismatch_indices[: minhash.RADIUS]] += 1
    symbols[2, mismatch_indices] += 2
    shifts = minhash.BITS * np.arange(minhash.SYMBOLS_PER_CHUNK)
    packed = (symbols.reshape(60, minhash.CHUNKS, -1) << shifts).sum(axis=2)
    nodes = from_rows(
        spark, enumerate(packed.tolist()), "node bigint, signature array<bigint>"
    )
    nodes = nodes.withColumns({"label": F.col("node"), "cell": F.col("node") % 3})

    pair_batches = find_near_pairs(
        find_shared_buckets(nodes), nodes, slice_rows=12
    ).collect()
    actual = sorted(
        tuple(sorted(pair))
        for row in pair_batches
        for pair in zip(row.lefts, row.rights)
    )
    pairs = itertools.combinations(range(60), 2)
    assert actual == [
        (a, b) for a, b in pairs if (symbols[a] != symbols[b]).sum() <= minhash.RADIUS
    ]
    assert (0, 1) in actual and (0, 2) not in actual


def test_rejects_similarity_threshold_too_low_for_radius(spark):
    assert minhash.miss_probability(0.8) < 1e-6
    with pytest.raises(ValueError, match="would miss"):
        cluster_near_duplicates(documents(spark, []), percent=60)


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
