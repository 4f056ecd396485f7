"""Reading JSON array files. All files here are made up for the tests, the damaged ones too."""

import json
import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from eventmart.model import STAGING, TEXT_PART_COLUMNS
from eventmart.operators import records
from eventmart.session import settings_applied
from eventmart.sources import arrays
from eventmart.sources.landing import list_landed_files
from tests import record_rules
from tests.support import make_json_line, make_record, values

TRICKY_ELEMENTS = [
    make_record(),
    make_record(user_id='"},{"', extra=[[1, 2], {"a": [3, {"b": "]"}]}]),
    make_record(user_id="\\" * 5, action_type='\\",\\\\"'),
    make_record(user_id="検索🔑,", timestamp=1710037800000000999),
    *[None, True, 1.5, "a, b", "[1, 2]", "#1", [], [1, [2, 3], 4], {}],
]


def read_validated_rows(spark, landing) -> list:
    elements_df = records.validate_elements(
        arrays.read_elements(list_landed_files(spark, str(landing.path)))
    )
    rows = elements_df.drop("fields").collect()
    return sorted(
        rows, key=lambda row: (row.source_file, row.element_no or 0, row.part_no or 0)
    )


def concat_parts(parts: list, content: bytes) -> bytes:
    """Concatenate part payloads, asserting that they are in order and match their byte ranges in the file."""
    payloads = [
        bytes(part.payload_bytes) if part.payload is None else part.payload.encode()
        for part in parts
    ]
    assert payloads == [content[part.byte_start : part.byte_stop] for part in parts]
    assert [part.part_no for part in parts] == list(range(len(parts)))
    return b"".join(payloads)


def read_files(spark, landing) -> dict[str, list | str]:
    """Map file names to their ordered, parsed elements (or status for non-arrays), asserting payloads are unaltered."""
    results = {}
    for path, rows in groupby(
        read_validated_rows(spark, landing), lambda row: row.source_file
    ):
        name, rows = path.rpartition("/")[2], list(rows)
        content, status = (landing.path / name).read_bytes(), rows[0].file_status
        if status == "bad_file":
            assert concat_parts(rows, content) == content
        if rows[0].element_no is None:
            results[name] = [] if status == "array" else status
        else:
            assert [row.element_no for row in rows] == list(range(len(rows)))
            assert all(row.payload.encode() in content for row in rows)
            results[name] = [record_rules.parse(row.payload) for row in rows]
    return results


@pytest.mark.parametrize("chunk_bytes", [1, 7, 100, 1_000_000])
def test_matches_python_json_parser_for_any_chunk_size(spark, landing, chunk_bytes):
    rng = random.Random(chunk_bytes)
    bodies = [
        json.dumps(
            rng.choices(TRICKY_ELEMENTS, k=rng.randint(1, 6)),
            indent=rng.choice([None, 1]),
            ensure_ascii=False,
        )
        for _ in range(20)
    ]
    bodies += [record_rules.corrupt(body, rng) for body in bodies * 3]
    bodies += [
        "[1,]",
        "[,1]",
        "[1, ,2]",
        "[1,2",
        "[1,2],",
        "[1,2],[3,4]",
        "[1,2][3,4]",
        '{"a":1,"b":2}',
        " [\r\n ] ",
    ]
    expected = {}
    for index, body in enumerate(bodies):
        parsed = record_rules.parse(body)
        expected[landing.deliver(f"{index}.json", body).name] = (
            parsed if isinstance(parsed, list) else "bad_file"
        )
    with settings_applied(spark, {arrays.CHUNK_BYTES_SETTING: str(chunk_bytes)}):
        assert read_files(spark, landing) == expected


def test_non_array_files_are_classified_as_blank_or_bad(spark, landing):
    contents = {
        "blank": ["{}", " null\n", "false", '""', "0.0"],
        "bad_file": ["", " ", "17", "<html>", b'["\xff"]'],
    }
    expected = {
        landing.deliver(f"{status}{index}", content).name: status
        for status in contents
        for index, content in enumerate(contents[status])
    }
    assert read_files(spark, landing) == expected


@pytest.mark.parametrize("chunk_bytes", [3000, 1_000_000])
def test_exceeding_json_parser_limits_does_not_reject_record_or_file(
    spark, landing, chunk_bytes
):
    landing.deliver(
        "a.json",
        f"[{','.join([make_json_line(), *record_rules.BEYOND_PARSER_LIMITS, make_json_line()])}]",
    )
    with settings_applied(spark, {arrays.CHUNK_BYTES_SETTING: str(chunk_bytes)}):
        rows = read_validated_rows(spark, landing)
    assert [(row.status, row.device) for row in rows] == [("ok", "web")] * (
        len(record_rules.BEYOND_PARSER_LIMITS) + 2
    )


def test_large_file_is_split_evenly_across_partitions(spark, landing, as_if_huge):
    landing.deliver(
        "large.json", [make_record(user_id=f"user {index}") for index in range(20_000)]
    )
    elements_df = arrays.read_elements(list_landed_files(spark, str(landing.path)))
    index_matches = F.col("payload").contains(
        F.format_string('"user %d"', "element_no")
    )
    row_counts = [
        row[1]
        for row in elements_df.groupBy(F.spark_partition_id())
        .agg(F.count_if(index_matches))
        .collect()
    ]
    assert sum(row_counts) == 20_000
    assert max(row_counts) < 1.5 * 20_000 / min(
        spark.sparkContext.defaultParallelism, 8
    )


def test_read_fails_if_file_changes_after_listing(spark, landing):
    landing.deliver("a.json", [make_record()])
    landed_files = list_landed_files(spark, str(landing.path))
    landing.deliver("a.json", [make_record(), make_record()])
    with pytest.raises(Exception, match="has changed since it was listed"):
        arrays.read_elements(landed_files).collect()
