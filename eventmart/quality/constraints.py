"""Database-style constraint checks for a star schema stored as files.

Checks only report violations; pass the report to :func:`require_passed` to enforce them. Nulls violate only
not-null rules, and string comparisons are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.functions import limits
from eventmart.model import MAX_CHARS, STAGING, Table
from eventmart.operators.frames import union_all
from eventmart.operators.skew import fits_broadcast, lookup
from eventmart.sources.scratch import materialize, materialize_measured

FACT_KEYS_AND_TIME = ("event_timestamp", "user_key", "action_key")


class QualityError(RuntimeError):
    """Raised when an enforced data quality check finds violations."""


@dataclass(frozen=True)
class Rule:
    """A single-column constraint: 'not_null', 'max_length', 'unique' or 'foreign_key' referencing ``parent``."""

    table: Table
    column: str
    name: str
    parent: Table | None = None


def staging_rules() -> list[Rule]:
    return [
        Rule(STAGING, c, "not_null")
        for c in ("user_id", "event_timestamp", "action_type", "load_ts")
    ]


def star_rules(users: Table, actions: Table, facts: Table) -> list[Rule]:
    """Return all constraints for the given star schema tables."""
    dimension_columns = [
        (table, column) for table in (users, actions) for column in table.columns
    ]
    return [
        *[
            Rule(table, column, name)
            for table, column in dimension_columns
            for name in ("not_null", "unique")
        ],
        *[
            Rule(facts, column, "not_null")
            for column in ("fact_key", *FACT_KEYS_AND_TIME)
        ],
        Rule(facts, "fact_key", "unique"),
        Rule(facts, "user_key", "foreign_key", users),
        Rule(facts, "action_key", "foreign_key", actions),
        *[
            Rule(t, c, "max_length")
            for t in (users, actions, facts)
            for c in t.columns
            if c in MAX_CHARS
        ],
    ]


def check_rules(tables: dict[Table, DataFrame], rules: list[Rule]) -> DataFrame:
    """Return one row per rule with the checked row count, the violation count and whether it passed.

    A table's foreign key and row-level rules share a single scan, and each unique key needs one more.
    Counts are pre-aggregated by key, so each task shuffles at most one row per key.
    """
    reports = [
        _check_unique(rule, tables[rule.table])
        for rule in rules
        if rule.name == "unique"
    ]
    for table in tables:
        if single_scan_rules := [
            rule for rule in rules if rule.table is table and rule.name != "unique"
        ]:
            reports.append(_check_in_one_scan(single_scan_rules, tables[table], tables))
    return (
        union_all(reports)
        .select(F.inline("lines"))
        .withColumn("passed", F.col("violations") == 0)
    )


def require_passed(report_df: DataFrame) -> DataFrame:
    """Materialize and return a :func:`check_rules` report, raising :class:`QualityError` if any rule failed."""
    message = F.format_string(
        "%s.%s breaks %s in %d rows",
        "table_name",
        "column_name",
        "rule_name",
        "violations",
    )
    materialized_df, metrics = materialize_measured(
        report_df, "checks", findings=F.collect_list(F.when(~F.col("passed"), message))
    )
    if metrics["findings"]:
        raise QualityError("; ".join(sorted(metrics["findings"])))
    return materialized_df


def any_null(*columns: str) -> Column:
    return F.expr(" OR ".join(f"{column} IS NULL" for column in columns))


def facts_with_null_keys(facts_df: DataFrame) -> DataFrame:
    return facts_df.filter(any_null(*FACT_KEYS_AND_TIME))


def null_key_report(table_name: str, facts_df: DataFrame) -> DataFrame:
    """Return one row with a fact table's null timestamp and key counts and a 'PASSED' or 'WARNING' verdict."""
    return facts_df.agg(
        F.lit(table_name).alias("table_name"),
        F.count("*").alias("total_rows"),
        *[
            F.count_if(F.col(column).isNull()).alias(f"null_{column}s")
            for column in FACT_KEYS_AND_TIME
        ],
        F.count_if(any_null(*FACT_KEYS_AND_TIME)).alias("bad_rows"),
    ).withColumn(
        "verdict", F.when(F.col("bad_rows") == 0, "PASSED").otherwise("WARNING")
    )


def find_orphan_keys(facts_df: DataFrame, dim_df: DataFrame, key: str) -> DataFrame:
    """Return foreign key values missing from the dimension, with their fact count and event time range."""
    return (
        _count_by_key_with_membership(
            facts_df.filter(F.col(key).isNotNull()).select(key, "event_timestamp"),
            dim_df,
            key,
            F.min("event_timestamp").alias("first_event"),
            F.max("event_timestamp").alias("last_event"),
        )
        .filter(~F.col("is_member"))
        .select(
            F.lit(key).alias("column_name"),
            F.col(key).alias("orphan_key"),
            F.col("rows").alias("fact_rows"),
            "first_event",
            "last_event",
        )
    )


def find_duplicate_values(df: DataFrame, column: str) -> DataFrame:
    """Return a column's duplicate values, materialized so that the result size is known."""
    return materialize(
        df.groupBy(column).count().filter(F.col("count") > 1).select(column),
        "repeated-values",
    )


def duplicate_value_report(table_name: str, df: DataFrame, column: str) -> DataFrame:
    """Report each duplicate value in a column with its total and distinct row counts."""
    df = df.filter(F.col(column).isNotNull())
    if not fits_broadcast(df):
        # Shuffle only the key column to find the few duplicates that need a full-row comparison.
        df = lookup(df, find_duplicate_values(df, column), [column], "left_semi")
    return (
        df.groupBy(*df.columns)
        .count()
        .groupBy(column)
        .agg(F.sum("count").alias("occurrences"), F.count("*").alias("distinct_rows"))
        .filter(F.col("occurrences") > 1)
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(column).alias("column_name"),
            F.col(column).cast("string").alias("key_value"),
            "occurrences",
            "distinct_rows",
        )
    )


def find_overlong_values(df: DataFrame, *keep_columns: str) -> DataFrame:
    """Return one row per value that exceeds its column's length limit, with ``keep_columns`` first."""
    length_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.col(column).alias("bad_value"),
            F.char_length(column).alias("char_count"),
            F.lit(limit).alias("max_chars"),
        )
        for column, limit in MAX_CHARS.items()
    ]
    lengths_df = df.filter(~limits.within_limits()).select(
        *keep_columns, F.inline(F.array(*length_structs))
    )
    return lengths_df.filter(F.col("char_count") > F.col("max_chars"))


def _violation_condition(rule: Rule) -> Column:
    if rule.name not in ("not_null", "max_length"):
        raise ValueError(f"Unknown rule {rule.name!r}")
    return (
        F.col(rule.column).isNull()
        if rule.name == "not_null"
        else ~limits.within_limits(rule.column)
    )


def _check_unique(rule: Rule, df: DataFrame) -> DataFrame:
    duplicate_count = F.when(
        F.col(rule.column).isNotNull() & (F.col("count") > 1), F.col("count")
    )
    line = _report_line(rule, _sum_or_zero("count"), _sum_or_zero(duplicate_count))
    return df.groupBy(rule.column).count().agg(F.array(line).alias("lines"))


def _check_in_one_scan(
    rules: list[Rule], df: DataFrame, tables: dict[Table, DataFrame]
) -> DataFrame:
    fk_rules = [rule for rule in rules if rule.name == "foreign_key"]
    row_rules = {
        f"broken_{index}": rule
        for index, rule in enumerate(rules)
        if rule not in fk_rules
    }
    if not fk_rules:
        lines = [
            _report_line(rule, F.count("*"), F.count_if(_violation_condition(rule)))
            for rule in rules
        ]
        return df.agg(F.array(*lines).alias("lines"))

    # Each row is counted once per foreign key, so row-level rules take their totals from the first key only.
    foreign_keys = F.posexplode(F.array(*[rule.column for rule in fk_rules])).alias(
        "rule_no", "key"
    )
    keys_df = df.select(
        foreign_keys,
        *[_violation_condition(rule).alias(name) for name, rule in row_rules.items()],
    )
    for index, rule in enumerate(fk_rules):
        parent_df = tables[rule.parent].selectExpr(
            f"{index} AS rule_no", f"{rule.column} AS key", "true AS is_member"
        )
        keys_df = keys_df.unionByName(parent_df, allowMissingColumns=True)
    key_counts_df = keys_df.groupBy("rule_no", "key").agg(
        F.count_if(F.isnull("is_member")).alias("rows"),
        (F.col("key").isNotNull() & (F.count("is_member") == 0)).alias("is_orphan"),
        *[F.count_if(name).alias(name) for name in row_rules],
    )

    def total(column: str, rule_no: int = 0, condition: Column | bool = True) -> Column:
        return _sum_or_zero(
            F.when((F.col("rule_no") == rule_no) & condition, F.col(column))
        )

    lines = [
        _report_line(rule, total("rows"), total(name))
        for name, rule in row_rules.items()
    ]
    lines += [
        _report_line(fk, total("rows"), total("rows", i, F.col("is_orphan")))
        for i, fk in enumerate(fk_rules)
    ]
    return key_counts_df.agg(F.array(*lines).alias("lines"))


def _sum_or_zero(counts: Column | str) -> Column:
    return F.coalesce(F.sum(counts), F.lit(0))


def _count_by_key_with_membership(
    df: DataFrame, dim_df: DataFrame, key: str, *agg_exprs: Column
) -> DataFrame:
    """Count rows per key and flag keys found in ``dim_df`` as ``is_member``, in one skew-resistant aggregation."""
    dim_keys_df = dim_df.select(key, F.lit(True).alias("is_member"))
    combined_df = df.withColumn("is_member", F.lit(False)).unionByName(
        dim_keys_df, allowMissingColumns=True
    )
    return combined_df.groupBy(key).agg(
        F.count_if(~F.col("is_member")).alias("rows"),
        F.max("is_member").alias("is_member"),
        *agg_exprs,
    )


def _report_line(rule: Rule, checked_rows: Column, violations: Column) -> Column:
    return F.struct(
        F.lit(rule.table.name).alias("table_name"),
        F.lit(rule.column).alias("column_name"),
        F.lit(rule.name).alias("rule_name"),
        checked_rows.alias("checked_rows"),
        violations.alias("violations"),
    )
