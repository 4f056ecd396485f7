import random
from collections import Counter, defaultdict

import pytest

from eventmart.llm.corpus import deterministic_uniform
from eventmart.llm.mixing import mix_sources, repeat_documents
from eventmart.llm.queries import source_mix
from eventmart.operators.frames import from_rows
from tests.llm.corpora import documents, sort_rows, read_sample_rows, split_words

JVM_ONLY = True


def compute_expected_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source for source in weights if scale * weights[source] > 2 * sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: scale * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            del weights[source]


def assert_valid_mixture(rows):
    """Assert that ``(source, text, size, source_size, target, copies)`` rows meet the per-source targets."""
    sizes = Counter()
    sampled_sizes = Counter()
    max_doc_sizes = defaultdict(int)
    for source, text, size, _, _, copies in rows:
        assert size == len(split_words(text)) and 0 <= copies <= (2 if size else 0)
        sizes[source] += size
        sampled_sizes[source] += size * copies
        max_doc_sizes[source] = max(max_doc_sizes[source], size)
    targets = compute_expected_targets(sizes)
    for source, _, _, source_size, target, _ in rows:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert abs(sampled_sizes[source] - target) <= max_doc_sizes[source] / 2


def test_edge_cases_meet_targets_deterministically(spark, as_if_huge):
    rng = random.Random(0)
    sources = [None, "", "B", "a", "é", "\uffff", "😀", *["hot"] * 5]
    rows = [
        (doc_id, "w " * int(rng.paretovariate(1.2)), None, rng.choice(sources))
        for doc_id in range(900)
    ]
    rows += [
        (900, None, None, "a"),
        (901, "", None, "blank"),
        (902, "w\n" * 30_000, None, "one"),
    ]
    rows += [(None, "w", None, "a")]
    rows += [rows[0]]
    first, second = (
        mix_sources(documents(spark, rows, partitions), (5, 2, 1)).collect()
        for partitions in (1, 5)
    )
    assert sort_rows(first) == sort_rows(second) and len(first) == len(rows)
    assert_valid_mixture(
        [(row.document.source, row.document.text, *row[1:]) for row in first]
    )


def test_sampling_selects_prefix_of_pareto_order(spark):
    rows = [
        (doc_id, "w " * (1 + doc_id * 7 % 300), None, "only") for doc_id in range(400)
    ]
    docs = documents(spark, rows)
    draws = dict(docs.select("doc_id", deterministic_uniform("doc_id", 0)).collect())
    mix = mix_sources(docs, [1], budget=1.95).collect()

    def inclusion_prob(scale, row):
        return min(1.0, scale * row.size.bit_length())

    low, high, target = 0.0, 1.0, 0.95 * mix[0].source_size
    for _ in range(50):
        mid = (low + high) / 2
        low, high = (
            (mid, high)
            if sum(inclusion_prob(mid, row) * row.size for row in mix) < target
            else (low, mid)
        )

    def odds_ratio(row):
        draw = draws[row.document.doc_id]
        prob = inclusion_prob(low, row)
        return draw / (1 - draw) * (1 - prob) / prob

    copies = [row.copies for row in sorted(mix, key=odds_ratio)]
    assert copies == sorted(copies, reverse=True) and set(copies) == {1, 2}
    assert {row.copies for row in mix if inclusion_prob(low, row) == 1} == {2}


def test_weights_table_repeats_only_listed_sources(spark):
    docs = documents(spark, [(1, "a b", None, "wanted"), (2, "c d", None, "unlisted")])
    mix = mix_sources(
        docs,
        from_rows(spark, [("wanted", 1.0)], "source string, weight double"),
        max_epochs=3,
    )
    copies = repeat_documents(mix).select("doc_id", "copy_no", "size").collect()
    assert sorted(copies) == [(1, copy_no, "extra") for copy_no in (1, 2, 3)]


def test_sample_meets_source_targets(spark, sample_dir):
    texts = dict(read_sample_rows(sample_dir, "documents", "doc_id", "text"))
    rows = source_mix(spark, sample_dir).collect()
    assert_valid_mixture(
        [
            (
                row.source,
                texts[row.doc_id],
                row.size,
                row.source_size,
                row.target,
                row.copies,
            )
            for row in rows
        ]
    )


def test_empty_input(spark):
    assert mix_sources(documents(spark, []), (5, 2, 1)).collect() == []
