"""Line-level deduplication using only DataFrame operations.

Repeated runs of lines, including blank lines inside them, are found by winnowing (Schleimer, Wilkerson and Aiken, 2003):

1. In every window of ``min_run`` lines, select the minimum line hash as the fingerprint. Identical windows select
   the same line, so every repeated run of that length is guaranteed to share a fingerprint.
2. Join each occurrence of a fingerprint to its first occurrence in the corpus, and extend the match in both
   directions over the neighbouring lines. Overlapping matches of successive fingerprints cover longer runs.
3. If a match ends early, the window may still duplicate an occurrence other than the first. Group these unmatched
   windows by their line hashes, which keeps the result exact without comparing all pairs of occurrences.

Winnowing cannot detect duplicates shorter than its window, which includes most boilerplate, so every line is also
compared with the first occurrence of its own hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmart.llm.corpus import row_key, materialize, select_texts
from eventmart.operators.frames import with_column_evaluated_once
from eventmart.operators.skew import lookup


def remove_repeated_lines(docs: DataFrame, min_run: int = 3) -> DataFrame:
    """Remove every non-blank line that also occurs earlier in the corpus, regardless of length or frequency.

    Lines are split on line feeds and compared by a 64-bit hash of their exact text. Blank lines are not compared, and
    are removed only inside a repeated run of at least ``min_run`` non-blank lines. Occurrences are ordered by
    ``doc_id`` (nulls first), then by line number. Runs are detected on the input, before any lines are removed.

    Returns one row per input row: ``document`` (a struct of all its columns), ``n_lines``, ``removed_lines``
    (zero-based, ascending) and ``kept_text``. A null text has no lines and stays null, and an empty text
    is one blank line. Rows with the same id and text count as one document and get the same result.
    """
    runs = find_repeated_runs(docs, min_run)
    run_lines = runs.select(
        "key", F.explode(F.sequence("first_line", "last_line")).alias("line_no")
    )
    duplicate_lines = run_lines.unionByName(_find_duplicate_lines(docs))
    removed_lines = duplicate_lines.groupBy("key").agg(
        F.sort_array(F.collect_set("line_no")).alias("removed")
    )
    # Avoid a broadcast join: the arrays grow with the corpus and are much larger in memory than on disk.
    removed_lines = materialize(removed_lines, "removed").hint("merge")

    joined = docs.select(F.struct("*").alias("document"), row_key().alias("key")).join(
        removed_lines, "key", "left"
    )
    joined = with_column_evaluated_once(joined, "lines", F.split("document.text", "\n"))
    kept_line_nos = F.array_except(
        F.sequence(F.lit(0), F.array_size("lines") - 1), "removed"
    )
    kept_text = F.array_join(
        F.transform(kept_line_nos, lambda line_no: F.get("lines", line_no)), "\n"
    )
    return joined.select(
        "document",
        F.coalesce(F.array_size("lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce("removed", F.array().cast("array<int>")).alias("removed_lines"),
        F.when(F.isnull("removed"), F.col("document.text"))
        .otherwise(kept_text)
        .alias("kept_text"),
    )


def compute_fingerprints(docs: DataFrame, window_size: int) -> DataFrame:
    """Select the rightmost minimum line hash of each window as its fingerprint.

    Returns ``key``, ``position`` among non-blank lines, ``fingerprint``, ``hashes`` and ``line_nos``. The two arrays
    cover the selected line and ``window_size - 1`` lines on either side, padded with nulls outside the text.
    """
    hashed_docs = _hash_lines(docs).filter(F.size("lines") >= window_size)

    def min_hash_position(start: Column) -> Column:
        positions = [start + offset for offset in range(window_size)]
        entries = [
            F.struct(F.get("lines", pos)["hash"].alias("hash"), (-pos).alias("negated"))
            for pos in positions
        ]
        return -F.array_min(F.array(*entries))["negated"]

    def build_fingerprint(position: Column) -> Column:
        context_lines = [
            F.get("lines", position + offset)
            for offset in range(1 - window_size, window_size)
        ]
        return F.struct(
            position.alias("position"),
            context_lines[window_size - 1]["hash"].alias("fingerprint"),
            F.array(*(line["hash"] for line in context_lines)).alias("hashes"),
            F.array(*(line["no"] for line in context_lines)).alias("line_nos"),
        )

    min_positions = F.array_distinct(
        F.transform(
            F.sequence(F.lit(0), F.size("lines") - window_size), min_hash_position
        )
    )
    return hashed_docs.select(
        "key", F.inline(F.transform(min_positions, build_fingerprint))
    )


def find_repeated_runs(docs: DataFrame, window_size: int) -> DataFrame:
    """Return line ranges (``key``, ``first_line``, ``last_line``) covering every window that repeats an earlier one."""
    fingerprints = materialize(compute_fingerprints(docs, window_size), "fingerprints")
    centre = window_size - 1
    location = F.struct("key", "position")
    first_occurrences = _find_first_occurrences(
        fingerprints, "fingerprint", F.struct(location.alias("place"), "hashes")
    )
    duplicates = lookup(fingerprints, first_occurrences, ["fingerprint"]).filter(
        location > F.col("first.place")
    )
    n_before = _match_length(range(centre - 1, -1, -1))
    n_after = _match_length(range(centre + 1, centre + window_size))
    matches = materialize(
        duplicates.select(
            *fingerprints.columns, n_before.alias("back"), n_after.alias("ahead")
        ),
        "matches",
    )
    start = centre - F.col("back")
    end = centre + F.col("ahead")
    extended_runs = matches.filter(end - start >= centre).select(
        "key", *_line_range(start, end)
    )

    offset = F.col("offset")
    windows = matches.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.lit(centre)))
    )
    unmatched = windows.filter((offset < start) | (offset + centre > end)).select(
        "key",
        (F.col("position") + offset).alias("position"),
        F.slice("hashes", offset + 1, window_size).alias("run"),
        *_line_range(offset, offset + centre),
    )
    unmatched = unmatched.dropna(subset=["first_line", "last_line"])
    fallback_runs = lookup(
        unmatched, _find_first_occurrences(unmatched, "run", location), ["run"]
    ).filter(location > F.col("first"))
    return extended_runs.unionByName(fallback_runs.select(*extended_runs.columns))


def _find_duplicate_lines(docs: DataFrame) -> DataFrame:
    """Return the ``key`` and ``line_no`` of each non-blank line that duplicates an earlier line."""
    lines = materialize(_hash_lines(docs).select("key", F.inline("lines")), "lines")
    location = F.struct("key", "no")
    duplicates = lookup(
        lines, _find_first_occurrences(lines, "hash", location), ["hash"]
    ).filter(location > F.col("first"))
    return duplicates.select("key", F.col("no").alias("line_no"))


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return each document's ``key`` and its non-blank ``lines`` as structs of ``hash`` and ``no``."""
    hashed_lines = F.transform(
        F.split("text", "\n"),
        lambda line, line_no: F.when(
            line.rlike(r"\S"),
            F.struct(F.xxhash64(line).alias("hash"), line_no.alias("no")),
        ),
    )
    keyed_docs = with_column_evaluated_once(select_texts(docs), "key", row_key())
    return with_column_evaluated_once(
        keyed_docs, "lines", F.array_compact(hashed_lines)
    ).select("key", "lines")


def _find_first_occurrences(
    df: DataFrame, group_col: str, location: Column
) -> DataFrame:
    groups = df.groupBy(group_col).agg(
        F.min(location).alias("first"), F.count("*").alias("rows")
    )
    return materialize(groups.filter(F.col("rows") > 1).drop("rows"), "firsts")


def _match_length(indices: range) -> Column:
    """Count the leading ``indices`` at which the context hashes match those of the first occurrence."""
    length = F.lit(0)
    for index in reversed(indices):
        length = F.when(
            F.get("hashes", index) == F.get("first.hashes", index), length + 1
        ).otherwise(0)
    return length


def _line_range(first_index: Column, last_index: Column) -> list[Column]:
    return [
        F.get("line_nos", first_index).alias("first_line"),
        F.get("line_nos", last_index).alias("last_line"),
    ]
