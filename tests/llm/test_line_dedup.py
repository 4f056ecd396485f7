import math
import random

import pytest

from eventmart.llm.line_dedup import (
    compute_fingerprints,
    remove_repeated_lines,
    find_repeated_runs,
)
from eventmart.llm.queries import repeated_lines
from tests.llm.corpora import documents, sort_rows, generate_text, read_sample_rows

JVM_ONLY = True


def find_duplicate_run_lines(rows, min_run):
    def iter_windows(doc_id, text):
        lines = [
            (line_no, line)
            for line_no, line in enumerate((text or "").split("\n"))
            if line.strip(" \t\r\f\v")
        ]
        for start in range(len(lines) - min_run + 1):
            line_nos, content = zip(*lines[start : start + min_run])
            yield content, (-math.inf if doc_id is None else doc_id, start), range(
                line_nos[0], line_nos[-1] + 1
            )

    first_seen = {}
    for content, pos, _ in (window for row in rows for window in iter_windows(*row)):
        first_seen[content] = min(pos, first_seen.get(content, pos))
    for doc_id, text in rows:
        yield {
            i
            for content, pos, span in iter_windows(doc_id, text)
            if first_seen[content] < pos
            for i in span
        }


def brute_force(rows, min_run):
    for (doc_id, text), run_duplicates, line_duplicates in zip(
        rows, find_duplicate_run_lines(rows, min_run), find_duplicate_run_lines(rows, 1)
    ):
        removed = run_duplicates | line_duplicates
        lines = [] if text is None else text.split("\n")
        yield doc_id, len(lines), len(removed), text and "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )


def make_edge_case_rows():
    rng = random.Random(0)
    texts = [
        None,
        "",
        "\n\n\n\n",
        "x\ny",
        "x\ny\nz",
        "top\nx\n\n \ny\nz\n\nend",
        "same\n" * 9,
        "x\r\ny\r\nz\r\n",
    ]
    texts += [
        "\n".join(rng.choices(["a", "b", "c", "d", "e", "f", ""], k=rng.randrange(14)))
        for _ in range(80)
    ]
    texts += [
        "\n".join(map(str, range(20_000))),
        "\n".join(map(str, range(5000, 30_000))),
    ]
    return [*enumerate(texts), (500, "p\nq\nr"), (500, "p\nq\nr"), (None, "a\nb\nc")]


@pytest.mark.parametrize("min_run", [1, 3, 4])
def test_edge_cases_match_brute_force(spark, as_if_huge, min_run):
    rows = make_edge_case_rows()
    result = remove_repeated_lines(documents(spark, rows), min_run).collect()
    actual = [
        (row.document.doc_id, row.n_lines, len(row.removed_lines), row.kept_text)
        for row in result
    ]
    assert sort_rows(actual) == sort_rows(brute_force(rows, min_run))
    assert {row.document.lines for row in result} == {"extra"}


@pytest.mark.parametrize("min_run", [1, 3, 4])
def test_winnowing_alone_finds_exactly_the_repeated_runs(spark, as_if_huge, min_run):
    rows = make_edge_case_rows()
    runs = find_repeated_runs(documents(spark, rows), min_run).collect()
    actual = {
        (run.key.doc_id, i)
        for run in runs
        for i in range(run.first_line, run.last_line + 1)
    }
    assert actual == {
        (row[0], i)
        for row, duplicates in zip(rows, find_duplicate_run_lines(rows, min_run))
        for i in duplicates
    }


def test_removes_one_and_two_line_duplicates_even_in_short_documents(spark):
    long_line = generate_text("long", 60)
    cases = [
        (
            f"home\na\n{long_line}\nb\nleft\nright",
            f"home\na\n{long_line}\nb\nleft\nright",
        ),
        ("c\nhome\n\nd", "c\n\nd"),
        (f"e\n{long_line}\nf", "e\nf"),
        ("g\nleft\nright\nh", "g\nh"),
        ("home", ""),
        ("i\nj", "i\nj"),
        ("i\nj", ""),
        ("k\nk", "k"),
    ]
    docs = documents(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(cases)])
    result = (
        remove_repeated_lines(docs).select("document.doc_id", "kept_text").collect()
    )
    assert [row.kept_text for row in sorted(result)] == [
        expected for _, expected in cases
    ]


def test_winnowing_covers_every_window_at_expected_density(spark):
    docs = documents(spark, [(1, "\n".join(map(str, range(2000))))])
    positions = sorted(row.position for row in compute_fingerprints(docs, 7).collect())
    assert (
        max(curr - prev for prev, curr in zip([-1, *positions], [*positions, 2000]))
        <= 7
    )
    assert len(positions) == pytest.approx(2000 * 2 / 8, rel=0.1)


def test_sample_matches_brute_force(spark, sample_dir):
    expected = brute_force(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), 3
    )
    assert sort_rows(repeated_lines(spark, sample_dir).collect()) == sort_rows(expected)


def test_empty_input(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
