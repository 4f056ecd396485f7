"""Parallel reader for files of any size that each contain a single JSON array.

Spark's built-in readers process such a file in one task, and one bad element causes the others to be lost. This
reader splits a large file at top-level commas into byte ranges (*splits*), each a small array once bracketed:

1. Tasks scan the structure of fixed-size chunks. A task cannot know whether its chunk starts inside a string, so it
   returns results for both cases (see Ge et al., "Speculative Distributed CSV Data Parsing", 2019).
2. Running sums over a file's scan results determine the actual case and the starting nesting depth of each chunk,
   which identifies the commas that separate elements.
3. Each split's elements are counted and its syntax is validated without building values. The file is well-formed if
   and only if all its splits are. Splits are then exploded into elements, so each record is parsed only once.

A small file is a single split and skips these steps. Only byte ranges are shuffled, never records.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventmart.functions import json_text
from eventmart.operators.frames import with_column_evaluated_once
from eventmart.session import task_count
from eventmart.sources import json_bytes, landing
from eventmart.sources.landing import FileManifest
from eventmart.sources.scratch import materialize

# A task copies each split about ten times, so keep both settings small to limit memory use.
CHUNK_BYTES_SETTING = "spark.eventmart.arrays.chunkBytes"
ELEMENT_BYTES_SETTING = "spark.eventmart.arrays.maxElementBytes"
_CHUNK_BYTES, _ELEMENT_BYTES = 2 << 20, 128 << 20
_BYTES_PER_TASK = (256 << 10, 256 << 20)
_OPEN_COST_BYTES = 64 << 10

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def read_elements(manifest: FileManifest) -> DataFrame:
    """Return one row per array element with ``source_file``, a zero-based ``element_no`` and the raw ``payload``.

    Element rows have ``file_status`` 'array'. An empty array produces one row with a null ``element_no``, as does
    any other falsy JSON document, such as ``{}``, which gets status 'blank'. All other content is preserved.
    Malformed files ('bad_file') and oversized elements ('too_large') are returned as consecutive ranges from
    ``byte_start`` to ``byte_stop``, with a zero-based ``part_no``. Ranges that are not valid UTF-8 are stored in
    ``payload_bytes`` instead of ``payload``.
    """
    spark = manifest.rows.sparkSession
    chunk_bytes = int(spark.conf.get(CHUNK_BYTES_SETTING, str(_CHUNK_BYTES)))
    files_df = manifest.rows.selectExpr(
        "source_file", "file_bytes", "0L AS start", "file_bytes AS stop"
    )
    small_df = _read_small_files(
        manifest, files_df.where(F.col("file_bytes") <= chunk_bytes)
    )
    if manifest.largest_bytes <= chunk_bytes:
        return small_df
    max_element_bytes = max(
        int(spark.conf.get(ELEMENT_BYTES_SETTING, str(_ELEMENT_BYTES))), 2 * chunk_bytes
    )
    splits_df = _compute_byte_ranges(
        manifest, files_df.where(F.col("file_bytes") > chunk_bytes), chunk_bytes
    )
    large_df = _read_byte_ranges(
        manifest,
        splits_df.withColumn("too_large", _length() > max_element_bytes),
        chunk_bytes,
    )
    return small_df.unionByName(large_df, allowMissingColumns=True)


def _read_small_files(manifest: FileManifest, files_df: DataFrame) -> DataFrame:
    file_status = (
        F.when(_is_well_formed("elements"), "array")
        .when(json_text.is_falsy_document(F.col("content").cast("string")), "blank")
        .otherwise("bad_file")
    )
    raw_df = _map_ranges(
        manifest,
        files_df,
        _split_range_into_elements,
        "elements array<string>, content binary",
    )
    raw_df = with_column_evaluated_once(raw_df, "file_status", file_status)
    is_bad_file = F.col("file_status") == "bad_file"
    classified_df = raw_df.select(
        "source_file",
        "file_status",
        F.when(F.col("file_status") == "array", F.col("elements")).alias("elements"),
        F.when(
            is_bad_file,
            F.struct(F.lit(0).cast("bigint").alias("part_no"), *_text_part_columns()),
        ).alias("bad"),
    )
    return classified_df.select(
        "*", F.posexplode_outer("elements").alias("place", "element")
    ).select(
        "source_file",
        "file_status",
        F.col("place").cast("bigint").alias("element_no"),
        F.coalesce("element", "bad.payload").alias("payload"),
        *[
            f"bad.{name}"
            for name in ("part_no", "byte_start", "byte_stop", "payload_bytes")
        ],
    )


def _compute_byte_ranges(
    manifest: FileManifest, files_df: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return byte ranges that cover each file, excluding the commas between ranges.

    A range longer than two chunks contains a single element.
    """
    ordered_window = _file_order_window()
    file_window = Window.partitionBy("source_file")
    has_split_point = (
        _exclusive_running_sum("true_case.depth_change")
        + F.col("true_case.comma_depth")
    ).eqNullSafe(1)
    start_offsets = F.array(
        F.when(F.col("start") == 0, F.col("start")),
        F.when(F.col("has_cut"), F.col("true_case.first_comma") + 1),
        F.when(
            F.col("has_cut") & ~F.lead("has_cut").over(ordered_window),
            F.col("true_case.last_comma") + 1,
        ),
    )
    is_closed = F.sum("true_case.depth_change").over(file_window) == 0
    return (
        _map_ranges(
            manifest,
            _split_into_chunks(files_df, chunk_bytes),
            _scan_json_structure,
            json_bytes.OUTLINE,
        )
        .withColumn(
            "true_case",
            F.get("cases", (_exclusive_running_sum("quotes") % 2).cast("int")),
        )
        .withColumn("has_cut", has_split_point)
        .withColumns(
            {
                "starts": F.array_distinct(F.array_compact(start_offsets)),
                "is_closed": is_closed,
            }
        )
        .select(
            "source_file", "file_bytes", "is_closed", F.explode("starts").alias("start")
        )
        .withColumn(
            "stop", F.coalesce(F.lead("start").over(ordered_window) - 1, "file_bytes")
        )
    )


def _read_byte_ranges(
    manifest: FileManifest, splits_df: DataFrame, chunk_bytes: int
) -> DataFrame:
    size = F.when(_is_well_formed("count") & F.col("is_closed"), F.col("count"))
    counts_df = _map_ranges(
        manifest, splits_df, _count_elements, "count bigint, content binary"
    )
    # An empty split indicates an extra comma, unless it spans the whole file.
    is_valid = F.coalesce(
        F.col("size") >= (_length() < F.col("file_bytes")).cast("int"), F.lit(False)
    )
    window_cols = {
        "is_sound": F.bool_and(is_valid).over(Window.partitionBy("source_file")),
        "first": _exclusive_running_sum("size"),
    }
    validated_df = materialize(
        counts_df.select(*splits_df.columns, size.alias("size")).withColumns(
            window_cols
        ),
        "pieces",
    )

    valid_df = _map_ranges(
        manifest,
        validated_df.where("is_sound AND NOT too_large"),
        _split_range_into_elements,
        "elements array<string>",
    )
    elements_df = valid_df.select(
        "source_file", "first", F.posexplode_outer("elements")
    ).selectExpr(
        "source_file",
        "'array' AS file_status",
        "first + pos AS element_no",
        "col AS payload",
    )
    rejected_df = validated_df.where("if(is_sound, too_large, start = 0)").selectExpr(
        "source_file",
        "file_bytes",
        "start",
        "if(is_sound, stop, file_bytes) AS stop",
        "if(is_sound, 'too_large', 'bad_file') AS file_status",
        "if(is_sound, first, NULL) AS element_no",
    )
    parts_df = _map_ranges(
        manifest,
        _split_into_chunks(rejected_df, chunk_bytes),
        _read_part,
        "content binary",
    )
    parts_df = parts_df.select(
        "source_file", "file_status", "element_no", "part_no", *_text_part_columns()
    )
    return elements_df.unionByName(parts_df, allowMissingColumns=True)


def _split_into_chunks(ranges_df: DataFrame, chunk_bytes: int) -> DataFrame:
    start_offsets = F.sequence(
        "start", F.col("stop") - 1, F.lit(chunk_bytes).cast("bigint")
    )
    chunks_df = ranges_df.select(
        "*", F.posexplode(start_offsets).alias("part_no", "at")
    )
    return chunks_df.withColumns(
        {"start": F.col("at"), "stop": F.least(F.col("at") + chunk_bytes, "stop")}
    ).drop("at")


def _text_part_columns() -> list[Column]:
    text = F.try_validate_utf8(F.col("content").cast("string"))
    raw_bytes = F.when(text.isNull(), F.col("content")).alias("payload_bytes")
    return [
        text.alias("payload"),
        F.col("start").alias("byte_start"),
        F.col("stop").alias("byte_stop"),
        raw_bytes,
    ]


def _is_well_formed(split_result_column: str) -> Column:
    return F.col(split_result_column).isNotNull() & json_text.is_well_formed(
        F.col("content").cast("string")
    )


def _length() -> Column:
    return F.col("stop") - F.col("start")


def _file_order_window():
    return Window.partitionBy("source_file").orderBy("start")


def _exclusive_running_sum(column: str) -> Column:
    return F.sum(column).over(_file_order_window()) - F.col(column)


def _map_ranges(
    manifest: FileManifest,
    ranges_df: DataFrame,
    read_fn: Callable[..., dict],
    extra_ddl: str,
) -> DataFrame:
    """Distribute byte ranges across tasks and append the ``extra_ddl`` columns returned by ``read_fn(file, row)``."""
    cost_bytes = manifest.total_bytes + manifest.count * _OPEN_COST_BYTES
    num_tasks = task_count(ranges_df.sparkSession, cost_bytes, *_BYTES_PER_TASK)
    schema = StructType([*ranges_df.schema, *StructType.fromDDL(extra_ddl)])
    arrow_schema = to_arrow_schema(schema)
    open_file = landing.make_file_opener(manifest)

    def read_partition(batches):
        buffered_rows, buffered_bytes = [], 0
        for row in (row for batch in batches for row in batch.to_pylist()):
            with open_file(row) as file:
                buffered_rows.append({**row, **read_fn(file, row)})
            buffered_bytes += row["stop"] - row["start"]
            if buffered_bytes >= _CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)
                buffered_rows, buffered_bytes = [], 0
        if buffered_rows:
            yield pa.RecordBatch.from_pylist(buffered_rows, arrow_schema)

    return ranges_df.repartition(num_tasks).mapInArrow(read_partition, schema)


def _scan_json_structure(file: pa.NativeFile, row: dict) -> dict:
    return json_bytes.outline(file, row["start"], row["stop"])


def _split_range_into_elements(file: pa.NativeFile, row: dict) -> dict:
    """Read a byte range, add a bracket at each split point and extract the array elements.

    For an oversized range, ``null`` replaces the content and only the file's outer brackets are read.
    """
    start, stop = row["start"], row["stop"]
    prefix = b"[" * (start > 0)
    suffix = b"]" * (stop < row["file_bytes"])
    if row.get("too_large"):
        peek_bytes = min(stop - start, _CHUNK_BYTES)
        prefix = prefix or file.read_at(peek_bytes, start).lstrip(json_bytes.SPACE)[:1]
        suffix = (
            suffix
            or file.read_at(peek_bytes, stop - peek_bytes).rstrip(json_bytes.SPACE)[-1:]
        )
    content = (
        prefix
        + (b"null" if row.get("too_large") else file.read_at(stop - start, start))
        + suffix
    )
    return {"elements": json_bytes.split(content), "content": content}


def _count_elements(file: pa.NativeFile, row: dict) -> dict:
    split = _split_range_into_elements(file, row)
    return (
        {}
        if split["elements"] is None
        else {"count": len(split["elements"]), "content": split["content"]}
    )


def _read_part(file: pa.NativeFile, row: dict) -> dict:
    start, stop = json_bytes.whole_characters(file, row["start"], row["stop"])
    return {"start": start, "stop": stop, "content": file.read_at(stop - start, start)}
