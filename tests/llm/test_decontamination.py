import re

from eventmart.llm.decontamination import find_contamination
from eventmart.llm.queries import benchmark_contamination
from eventmart.operators.frames import from_rows
from tests.llm.corpora import (
    ascii_lower,
    documents,
    sort_rows,
    generate_text,
    run_reference_sql,
)

ITEM = generate_text("item", 30)
ITEMS = [
    (10, ITEM),
    (10, ITEM),
    (9, generate_text("item", 15)),
    (3, "Qué"),
    (4, "Two, words!"),
    (5, generate_text(5, 7)),
]
ITEMS += [
    (6, None),
    (7, "?!"),
    (None, generate_text(8, 14)),
    (11, "ha " * 20),
    (12, generate_text(12, 40, vocabulary=2)),
]
TEXTS = [
    None,
    "",
    "...",
    ITEM,
    ITEM.upper().replace(" ", "_-"),
    generate_text("item", 12),
    generate_text("item", 13),
    "QUÉ Qué two",
]
TEXTS += [
    "two words",
    f"{generate_text(1, 247)} {generate_text('item', 13)}",
    f"{generate_text(1, 248)} {generate_text('item', 13)}",
    generate_text(8, 20),
]
TEXTS += [
    f"{ITEM} {generate_text(2, 20_000)} {generate_text(5, 7)}",
    "ha " * 50,
    ITEM.partition(" ")[2],
    generate_text(3, 3000, vocabulary=2),
]
ROWS = [*enumerate(TEXTS), (3, ITEM), (3, "another text"), (None, ITEM)]


def make_benchmark_df(spark, items):
    return from_rows(spark, items, "item_id bigint, text string").selectExpr(
        "*", "1 AS words", "2 AS doc_id"
    )


def tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def brute_force(rows, items):
    ngram_index = {}
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for start in range(max(len(words) - 12, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 13]), set()).add(item_id)
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
        matched_positions, matched_item_ids = set(), set()
        for ngram_size in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - ngram_size + 1):
                if item_ids := ngram_index.get(
                    tuple(words[start : start + ngram_size])
                ):
                    matched_positions.update(range(start, start + ngram_size))
                    matched_item_ids |= item_ids - {None}
        yield doc_id, len(words), len(matched_positions), sorted(
            map(str, matched_item_ids)
        ), bool(matched_positions) and 20 * len(matched_positions) >= len(words)


def test_edge_cases_match_brute_force_without_broadcast(spark, as_if_huge):
    result_df = find_contamination(
        documents(spark, ROWS), make_benchmark_df(spark, ITEMS)
    ).drop("spans")
    assert sort_rows(result_df.collect()) == sort_rows(brute_force(ROWS, ITEMS))


def test_lower_containment_threshold_matches_ngrams_with_one_changed_word(spark):
    item_words = generate_text("short", 13).split()
    rows = [
        (
            position,
            " ".join(
                ["lead", *item_words[:position], "changed", *item_words[position + 1 :]]
            ),
        )
        for position in range(13)
    ]
    docs_df = documents(spark, [*rows, (99, " ".join(item_words[:6] + ["other"] * 7))])
    results = find_contamination(
        docs_df,
        make_benchmark_df(spark, [(1, " ".join(item_words))]),
        containment_percent=70,
    ).collect()
    assert {row.doc_id: row.spans for row in results} == {
        99: [],
        **{position: [(1, 14)] for position in range(13)},
    }


def test_sample_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(sample_dir, "benchmark_contamination")
    assert (
        sorted(map(tuple, benchmark_contamination(spark, sample_dir).collect()))
        == expected
    )


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), make_benchmark_df(spark, ITEMS)
        ).collect()
        == []
    )
    result_df = find_contamination(
        documents(spark, [(1, "a b")]), make_benchmark_df(spark, [])
    )
    assert result_df.collect() == [(1, 2, [], 0, [], False)]
