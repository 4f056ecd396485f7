"""Detect benchmark text in a corpus with a prefix-filtered set join (Chaudhuri et al., 2006; Xiao et al., 2008).

Each window of a benchmark item is a set of short shingles at fixed offsets. A document span matches the window
if it has enough of those shingles at the same offsets; by default, all of them.

1. Count the benchmark's shingles across the corpus, and sort each window's shingles by ascending frequency.
2. Join only on the prefix: a span missing at most m shingles must contain one of the window's m + 1 rarest.
3. Apply length and position filters to drop candidates where the document is too short or the window is out of bounds.
4. Verify the remaining candidates word by word.

The corpus is scanned twice and never shuffled. Bloom filters of bounded size prune nearly all of its shingles before
the joins. These are regular joins, so there is no limit on benchmark size.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventmart.llm.arrays import to_list_array, lengths_to_offsets, expand_ranges
from eventmart.llm.bloom import BloomFilter
from eventmart.llm.corpus import (
    row_key,
    materialize,
    materialize_with_metrics,
    select_texts,
)
from eventmart.llm.words import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    shingle_hashes,
    split_text_batches,
)
from eventmart.operators.frames import with_column_evaluated_once
from eventmart.operators.skew import lookup

_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_PROBE_SCHEMA = (
    "key struct<doc_id: bigint, text_hash: bigint>, n_words bigint, "
    "token bigint, position bigint, context_start bigint, context array<string>"
)
_PROBES_PER_BATCH = 20_000
_EMPTY_SPANS = "cast(array() as array<struct<start: bigint, end: bigint>>)"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    shingle_words: int = 3,
    containment_percent: int = 100,
    hit_percent: int = 5,
    keyed: bool = False,
) -> DataFrame:
    """Find the windows of ``benchmark`` items (``item_id``, ``text``) in ``docs`` (``doc_id``, ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An item shorter than
    ``window_words`` words is a single window. Returns one row per input row: ``doc_id``, ``n_words``, the matched
    ``spans`` (zero-based word offsets, end exclusive), ``n_hit`` (the number of words they cover), the sorted
    ``item_ids`` as strings, and ``contaminated`` (``n_hit`` is positive and at least ``hit_percent`` of ``n_words``).

    Null and empty texts have no words, so such documents are clean and such items match nothing. Duplicate rows get
    the same result, duplicate items count once, and an item with a null id matches but is omitted from ``item_ids``.
    If ``keyed`` is true, ``key`` replaces ``doc_id``, so rows with a null or duplicate id can be distinguished.
    """
    item_windows = materialize(
        _build_benchmark_windows(benchmark, window_words), "items"
    )
    distinct_windows = item_windows.select("window_id", "words").dropDuplicates(
        ["window_id"]
    )
    width = F.least(F.size("words"), F.lit(shingle_words))
    windows, metrics = materialize_with_metrics(
        _with_shingle_hashes(distinct_windows, shingle_words),
        "windows",
        widths=F.collect_set(width),
    )
    widths = sorted(metrics["widths"]) or [shingle_words]
    texts = select_texts(docs)

    tokens = windows.select(
        "window_id", F.posexplode("tokens").alias("offset", "token")
    )
    frequencies = materialize(
        _count_token_frequencies(texts, BloomFilter.of(tokens, "token"), widths),
        "frequencies",
    )
    tokens_with_frequency = lookup(tokens, frequencies, ["token"], "left")
    prefixes = materialize(
        _select_prefix_tokens(windows, tokens_with_frequency, containment_percent),
        "prefixes",
    )
    probes = materialize(
        _build_probes(texts, BloomFilter.of(prefixes, "token"), widths, window_words),
        "probes",
    )

    start = F.col("position") - F.col("offset")
    length = F.size("words")
    candidates = lookup(probes.where(F.isnotnull("token")), prefixes, ["token"])
    candidates = candidates.where((start >= 0) & (start + length <= F.col("n_words")))
    verified = candidates.where(
        _count_matching_shingles(start - F.col("context_start"), width)
        >= F.col("required")
    )
    span = F.struct(start.alias("start"), (start + length).alias("end"))
    occurrences = materialize(
        verified.select("key", "window_id", span.alias("span")), "occurrences"
    )

    occurrences_by_doc = lookup(
        occurrences, item_windows.select("window_id", "item_id"), ["window_id"]
    ).groupBy("key")
    hits = occurrences_by_doc.agg(
        *(
            F.sort_array(F.collect_set(name)).alias(f"{name}s")
            for name in ("span", "item_id")
        )
    )
    result = probes.where(F.isnull("token")).join(hits, "key", "left")
    result = result.withColumn("spans", F.coalesce("spans", F.expr(_EMPTY_SPANS)))
    return result.withColumn("n_hit", _count_covered_words("spans")).select(
        "key" if keyed else "key.doc_id",
        "n_words",
        "spans",
        "n_hit",
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        (
            (F.col("n_hit") > 0)
            & (100 * F.col("n_hit") >= hit_percent * F.col("n_words"))
        ).alias("contaminated"),
    )


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    lowercased = F.translate(
        F.col("text").cast("string"), string.ascii_uppercase, string.ascii_lowercase
    )
    items = with_column_evaluated_once(
        benchmark.select("item_id", "text"),
        "all",
        F.regexp_extract_all(lowercased, F.lit(_WORD), 0),
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("all") - window_words + 1, F.lit(1))
    )
    words = F.explode(
        F.transform(starts, lambda start: F.slice("all", start, window_words))
    )
    windows = items.where(F.size("all") > 0).select(
        F.col("item_id").cast("string"), words.alias("words")
    )
    return windows.distinct().withColumn(
        "window_id", F.unhex(F.md5(F.array_join("words", " ")))
    )


def _with_shingle_hashes(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Add each window's shingle hashes as ``tokens``, using the same hashing code as for documents."""

    def add_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = np.minimum(
                batch["words"].value_lengths().to_numpy(), shingle_words
            )
            for width in np.unique(widths).tolist():
                rows = batch.filter(widths == width)
                words = TokenizedTexts(rows["text"], NON_ALPHANUMERIC)
                tokens = shingle_hashes(words.hashes(), words.remaining(), width)[
                    words.remaining() >= width
                ]
                token_lists = to_list_array(
                    lengths_to_offsets(words.counts - width + 1), tokens.view(np.int64)
                )
                yield rows.drop_columns("text").append_column("tokens", token_lists)

    schema = "window_id binary, words array<string>, tokens array<bigint>"
    return windows.withColumn("text", F.array_join("words", " ")).mapInArrow(
        add_tokens, schema
    )


def _filter_shingles(
    words: TokenizedTexts, bloom_filter: BloomFilter, widths: list[int]
) -> Iterator[tuple]:
    """Yield the shingles that pass the Bloom filter, in bounded batches of ``(width, start positions, tokens)``."""
    hashes = words.hashes()
    remaining = words.remaining()
    for width in widths:
        tokens = shingle_hashes(hashes, remaining, width).view(np.int64)
        candidates = bloom_filter.candidates(tokens)
        candidates = candidates[remaining[candidates] >= width]
        for positions in np.array_split(
            candidates, len(candidates) // _PROBES_PER_BATCH + 1
        ):
            yield width, positions, tokens[positions]


def _count_token_frequencies(
    texts: DataFrame, bloom_filter: BloomFilter, widths: list[int]
) -> DataFrame:
    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            for _, _, tokens in _filter_shingles(
                TokenizedTexts(batch["text"], NON_ALPHANUMERIC, lower=True),
                bloom_filter,
                widths,
            ):
                yield pa.record_batch(
                    list(np.unique(tokens, return_counts=True)), ["token", "count"]
                )

    partial_counts = texts.select("text").mapInArrow(
        count_tokens, "token bigint, count bigint"
    )
    return partial_counts.groupBy("token").agg(F.sum("count").alias("frequency"))


def _select_prefix_tokens(
    windows: DataFrame, tokens_with_frequency: DataFrame, containment_percent: int
) -> DataFrame:
    """Select each window's rarest tokens, with their ``offset`` and the overlap ``required`` for a match."""
    entry = F.struct(
        F.coalesce("frequency", F.lit(0)).alias("frequency"), "token", "offset"
    )
    sorted_tokens = tokens_with_frequency.groupBy("window_id").agg(
        F.sort_array(F.collect_list(entry)).alias("by_rarity")
    )
    min_overlap = F.ceil(F.size("by_rarity") * containment_percent / 100).cast("int")
    prefix = F.inline(F.slice("by_rarity", 1, F.size("by_rarity") - min_overlap + 1))
    prefixes = sorted_tokens.join(windows, "window_id").select(
        "window_id", "words", min_overlap.alias("required"), prefix
    )
    return prefixes.where(F.col("frequency") > 0).drop("frequency")


def _build_probes(
    texts: DataFrame, bloom_filter: BloomFilter, widths: list[int], window_words: int
) -> DataFrame:
    """Emit one null-token row per document, and one row per candidate prefix token with its surrounding words.

    Only the widest shingles can be part of a longer window, so narrower ones need no surrounding context.
    """

    def generate_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = TokenizedTexts(batch["text"], NON_ALPHANUMERIC, lower=True)
            doc_columns = [batch["key"], pa.array(words.counts)]
            yield pa.record_batch(
                [
                    *doc_columns,
                    *(pa.nulls(len(batch), dtype) for dtype in schema.types[2:]),
                ],
                schema,
            )
            for width, positions, tokens in _filter_shingles(
                words, bloom_filter, widths
            ):
                margin = window_words - width if width == widths[-1] else 0
                doc_indices = np.searchsorted(words.bounds, positions, side="right") - 1
                doc_starts = words.bounds[doc_indices]
                context_starts = np.maximum(positions - margin, doc_starts)
                lengths = (
                    np.minimum(
                        positions + width + margin, words.bounds[doc_indices + 1]
                    )
                    - context_starts
                )
                contexts = to_list_array(
                    lengths_to_offsets(lengths),
                    words.strings(expand_ranges(context_starts, lengths)),
                )
                doc_values = [column.take(doc_indices) for column in doc_columns]
                yield pa.record_batch(
                    [
                        *doc_values,
                        tokens,
                        positions - doc_starts,
                        context_starts - doc_starts,
                        contexts,
                    ],
                    schema,
                )

    schema = to_arrow_schema(StructType.fromDDL(_PROBE_SCHEMA))
    return texts.select(row_key().alias("key"), "text").mapInArrow(
        generate_probes, _PROBE_SCHEMA
    )


def _count_matching_shingles(context_offset: Column, width: Column) -> Column:
    """Count the shingles of ``words`` that match ``context`` at the same position, shifted by ``context_offset``."""
    positions = F.sequence(F.lit(1), F.size("words") - width + 1)
    # Spark may evaluate this for candidates that the position filter rejects, and a slice must not start at 0.
    shift = F.greatest(context_offset, F.lit(0)).cast("int")
    matches = F.filter(
        positions,
        lambda pos: F.slice("words", pos, width)
        == F.slice("context", pos + shift, width),
    )
    return F.size(matches)


def _count_covered_words(spans_column: str) -> Column:
    """Count the words in the union of the spans, which must be sorted by start offset."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        newly_covered = end - F.greatest(acc["end"], span["start"])
        return F.struct((acc["words"] + newly_covered).alias("words"), end.alias("end"))

    return F.aggregate(
        spans_column, F.expr("named_struct('words', 0L, 'end', 0L)"), merge_span
    )["words"]
