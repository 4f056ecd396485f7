"""Source feed reports: record counts, schema drift, duplicate files and rejected records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.functions import clock, json_text
from eventmart.functions.record_fields import MANDATORY_KEYS, METADATA_KEYS, RECORD_KEYS
from eventmart.operators import records
from eventmart.operators.skew import lookup, with_row_number
from eventmart.sources.scratch import materialize


def counters_by_file(lines_df: DataFrame) -> DataFrame:
    """Count each file's total, valid and rejected lines, with rejections broken down by reason."""
    statuses = ("ok", "missing", "bad_ts", "not_object")
    return (
        records.validate_lines(lines_df)
        .groupBy("file_name")
        .agg(
            F.count("*").alias("raw_records"),
            *[
                F.count_if(F.col("status") == status).alias(f"{status}_records")
                for status in statuses
            ],
            (F.count_if(F.col("status") != "ok") / F.count("*")).alias("reject_rate"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
    )


def find_unknown_keys(lines_df: DataFrame) -> DataFrame:
    """Return record and metadata keys that are not in the schema, with their first and last arrival times."""

    def get_unknown_keys(scope: str, known_keys: tuple[str, ...]) -> Column:
        names = F.array_except(f"{scope}_keys", F.lit(list(known_keys)))
        return F.transform(
            names,
            lambda name: F.struct(F.lit(scope).alias("scope"), name.alias("key_name")),
        )

    unknown_keys = F.concat(
        get_unknown_keys("record", RECORD_KEYS),
        get_unknown_keys("metadata", METADATA_KEYS),
    )
    keys_df = (
        _parse_json_objects(lines_df)
        .filter(~F.col("is_plain"))
        .select("arrived_at", F.inline(unknown_keys))
    )
    return keys_df.groupBy("scope", "key_name").agg(
        F.count("*").alias("records"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max("arrived_at").alias("last_arrived_at"),
    )


def profile_field_types(lines_df: DataFrame) -> DataFrame:
    """Count each known field's JSON types per arrival date, with their share of that day's records."""

    def get_field_type(value: Column, key: str, keys_column: str) -> Column:
        is_present = value.isNotNull() | F.array_contains(keys_column, key)
        return F.when(is_present, json_text.json_type(value)).otherwise("absent")

    fields = F.col("fields")
    types = [
        *[
            get_field_type(fields[key], key, "record_keys").alias(key)
            for key in MANDATORY_KEYS
        ],
        get_field_type(F.col("metadata"), "metadata", "record_keys").alias("metadata"),
        *[
            get_field_type(fields[key], key, "metadata_keys").alias(f"metadata.{key}")
            for key in METADATA_KEYS
        ],
    ]
    # There are few distinct type combinations, so aggregate before unpivoting by field.
    grouped_df = (
        _parse_json_objects(lines_df)
        .groupBy(clock.day_of("arrived_at").alias("arrival_date"), *types)
        .count()
    )
    type_counts_df = (
        grouped_df.unpivot(["arrival_date", "count"], None, "field_name", "json_type")
        .groupBy("arrival_date", "field_name", "json_type")
        .agg(F.sum("count").alias("records"))
    )
    daily_total = F.sum("records").over(
        Window.partitionBy("arrival_date", "field_name")
    )
    return type_counts_df.withColumn("share", F.col("records") / daily_total)


def rank_duplicate_files(files_df: DataFrame) -> DataFrame:
    """Rank files with identical content by arrival order. Shuffles SHA-256 digests instead of file bodies."""
    digest = F.unhex(F.sha2("body", 256)).alias("digest")
    digests_df = materialize(
        files_df.select("file_id", "arrived_at", digest), "digests"
    )
    stats_df = digests_df.groupBy("digest").agg(
        F.min(F.struct("arrived_at", "file_id"))["file_id"].alias("first_file_id"),
        F.count("*").alias("deliveries"),
    )
    ranked_df = with_row_number(
        lookup(digests_df, stats_df, ["digest"]), ["digest"], ["arrived_at", "file_id"]
    )
    row_number = F.col("position")
    return ranked_df.select(
        "file_id",
        "first_file_id",
        row_number.alias("delivery_no"),
        "deliveries",
        (row_number > 1).alias("is_repeat"),
    )


def rejects_by_problem(rejected_df: DataFrame) -> DataFrame:
    """Revalidate stored rejected records and group them by current validation result and source device."""
    problem = F.when(F.col("status") == "missing", F.col("missing_fields")).otherwise(
        F.col("status")
    )
    return (
        records.validate_lines(rejected_df)
        .groupBy(problem.alias("problem"), "device")
        .agg(
            F.count("*").alias("records"),
            F.count_distinct("payload").alias("distinct_payloads"),
            F.min("rejected_at").alias("first_rejected_at"),
            F.max("rejected_at").alias("last_rejected_at"),
        )
    )


def _parse_json_objects(lines_df: DataFrame) -> DataFrame:
    """Return the JSON object lines with their tagged ``metadata``, ``record_keys`` and ``metadata_keys``.

    Records with only known keys (``is_plain``) are not reparsed, so their key lists and metadata object are empty.
    """
    objects_df = records.parse_lines(lines_df).filter(F.col("fields").isNotNull())
    body = F.btrim("payload", F.lit(" \t\r\n"))
    df = objects_df.withColumn(
        "tagged",
        F.when(~F.col("is_plain"), json_text.tag(json_text.truncate_keys(body))),
    )
    metadata_df = df.withColumn(
        "metadata", json_text.extract_fields(F.col("tagged"), ("metadata",))["metadata"]
    )
    has_metadata_fields = F.coalesce(
        *[F.col("fields")[key] for key in METADATA_KEYS]
    ).isNotNull()
    return metadata_df.withColumns(
        {
            "record_keys": json_text.object_keys(F.col("tagged")),
            "metadata_keys": json_text.object_keys(F.col("metadata")),
            "metadata": F.coalesce("metadata", F.when(has_metadata_fields, "{}")),
        }
    )
