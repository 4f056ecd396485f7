import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from corpus_pipeline import (
    STAGES,
    delete_repeated_lines,
    drop_contaminated,
    keep_identified_languages,
    keep_one_of_near_duplicates,
    run,
)
from eventmart.llm.corpus import materialize
from eventmart.llm.queries import repeated_lines
from tests.llm.corpora import documents, sort_rows, generate_text
from tests.support import physical_plan

ITEM = generate_text("item", 20)
FOOTER = "about us\ncontact\nimprint"


@pytest.fixture
def data_dir(tmp_path):
    pq.write_table(
        pa.table({"item_id": [1], "text": [ITEM]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir):
    texts = {
        1: f"{generate_text(1, 100)}\n{FOOTER}",
        2: f"{generate_text(2, 100)}\n{FOOTER}",
        3: FOOTER,
        4: None,
        5: "12345 !!!",
        6: "",
        7: generate_text(2, 101),
        8: f"{generate_text(8, 50)} {ITEM}",
        9: f"{generate_text(9, 20_000)} {ITEM}",
    }
    rows = [(doc_id, text, "en", "web") for doc_id, text in texts.items()]
    docs = documents(
        spark,
        [
            *rows,
            *[(10, generate_text(10, 80), None, None)] * 2,
            (None, generate_text(11, 30), "en", "web"),
        ],
    )
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.dtypes == input_dtypes
        ids_by_stage[name] = sorted(row.doc_id or 0 for row in docs.collect())
    assert ids_by_stage == {
        "language_id": [0, 1, 2, 3, 7, 8, 9, 10, 10],
        "line_dedup": [0, 1, 2, 7, 8, 9, 10, 10],
        "near_dedup": [0, 1, 2, 8, 9, 10],
        "decontamination": [0, 1, 2, 9, 10],
    }
    assert docs.filter("doc_id = 2").select("text", "n_chars").first() == (
        generate_text(2, 100),
        len(generate_text(2, 100)),
    )
    mixed = STAGES[-1][1](spark, docs, data_dir)
    assert sorted(row.copy_no for row in mixed.filter("doc_id = 10").collect()) == [
        1,
        2,
    ]


def test_line_dedup_keeps_first_occurrence_of_frequent_and_long_lines(spark, data_dir):
    frequent_line = "back to the top"
    long_line = generate_text("long", 60)
    rows = [
        (0, f"{frequent_line}\n{generate_text(0, 30)}\n{long_line}"),
        (1, f"{long_line}\n{generate_text(1, 30)}"),
    ]
    rows += [
        (doc_id, f"{generate_text(doc_id, 30)}\n{frequent_line}")
        for doc_id in range(2, 60)
    ]
    expected = sort_rows(
        [rows[0], *((doc_id, generate_text(doc_id, 30)) for doc_id in range(1, 60))]
    )
    docs = documents(spark, rows)
    assert (
        sort_rows(
            delete_repeated_lines(spark, docs, data_dir)
            .select("doc_id", "text")
            .collect()
        )
        == expected
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    assert (
        sort_rows(repeated_lines(spark, data_dir).select("doc_id", "text").collect())
        == expected
    )


@pytest.mark.parametrize(
    ("stage", "unwanted"),
    [(keep_identified_languages, "123 !"), (drop_contaminated, ITEM)],
)
def test_filters_evaluate_rows_with_same_id_independently(
    spark, data_dir, stage, unwanted
):
    clean_rows = [(1, generate_text(1, 50)), (None, generate_text(2, 50))]
    docs = documents(
        spark, [(*row, "en") for row in [*clean_rows, (1, unwanted), (None, unwanted)]]
    )
    assert sort_rows(
        stage(spark, docs, data_dir).select("doc_id", "text").collect()
    ) == sort_rows(clean_rows)


def test_duplicate_ids_are_pruned_before_shuffle(spark, data_dir):
    rows = (
        [(1, generate_text(1, 50))] * 30
        + [(None, generate_text(2, 50))] * 3
        + [(2, generate_text(1, 50)), (3, generate_text(3, 50))]
    )
    deduplicated = keep_one_of_near_duplicates(spark, documents(spark, rows), data_dir)
    assert "row_number(), 1, Partial" in physical_plan(deduplicated)
    assert sorted(row.doc_id or 0 for row in deduplicated.collect()) == [0, 0, 0, 1, 3]


def test_language_filter_keeps_text_in_unlabeled_corpus(spark, data_dir):
    docs = documents(spark, [(1, "some words"), (2, "123"), (3, None)])
    assert [
        row.doc_id for row in keep_identified_languages(spark, docs, data_dir).collect()
    ] == [1]


def test_empty_corpus_returns_empty_mix(spark, data_dir):
    documents(spark, []).write.parquet(f"{data_dir}/documents.parquet")
    assert run(spark, data_dir).collect() == []
