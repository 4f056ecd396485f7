"""Weighted source mixing by Pareto order sampling (Rosén, 1997), using only DataFrame operations.

1. Allocate the word budget to sources by weight. Each source is capped at ``max_epochs`` times its size, and any
   shortfall is redistributed to the other sources.
2. Give every document one guaranteed copy per full epoch of its source.
3. Fill the rest of the target with a fixed-size sample, measured in words. Inclusion probabilities are
   proportional to the binary logarithm of a document's size, so fragments are less likely to be repeated than
   full texts. Documents whose probability would exceed 1 get another guaranteed copy.
4. Rank the other documents by random odds divided by inclusion odds, and select them in order until the sample is full.

To avoid sorting an entire source, a histogram of the ranks locates the cutoff, and only that bin is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.corpus import (
    materialize,
    materialize_with_metrics,
    deterministic_uniform,
)
from eventmart.operators.skew import lookup, with_row_number


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Sequence[float],
    budget: float = 1.5,
    max_epochs: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document (``doc_id``, ``text``, ``source``) to include in a training mix.

    ``weights`` is either a table of ``source`` and ``weight``, where missing sources default to 0, or a sequence
    assigned round-robin to the sources in code point order, nulls last. The mix has ``budget`` times the word count
    of the corpus. Each source deviates from its target by at most half the size of its longest document.

    Returns one row per input row: ``document`` (a struct of all its columns), ``size`` in words, ``source_size``,
    its source's ``target`` and ``copies``. Null is treated as a separate source. Null and empty texts have size 0
    and no copies. The random draw depends only on ``doc_id`` and ``seed``, so reruns are deterministic, and duplicate
    rows tie and are included or excluded together. Empty input produces an empty result.
    """
    sized_docs = docs.select(
        F.struct("*").alias("document"),
        _source_key(),
        F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0))
        .cast("bigint")
        .alias("size"),
        deterministic_uniform("doc_id", seed).alias("draw"),
    )
    doc_sizes = materialize(sized_docs.drop("document"), "sizes")
    size_classes = materialize(
        doc_sizes.groupBy("origin", _size_class().alias("measure")).agg(
            F.sum("size").alias("words")
        ),
        "classes",
    )
    sources = _with_weights(
        size_classes.groupBy("origin").agg(F.sum("words").alias("source_size")), weights
    )
    plans = materialize(
        _build_sampling_plans(size_classes, _with_targets(sources, budget, max_epochs)),
        "designs",
    )
    plans_with_cutoffs = materialize(
        plans.join(_compute_rank_cutoffs(doc_sizes, plans), "origin", "left"), "plans"
    )

    extra_copy = (
        F.when(_inclusion_probability() >= 1, 1)
        .when(_pareto_rank() <= F.col("last_rank"), 1)
        .otherwise(0)
    )
    copies = (
        F.when(F.col("size") > 0, F.col("epochs") + extra_copy).otherwise(0).cast("int")
    )
    return lookup(sized_docs, plans_with_cutoffs, ["origin"]).select(
        "document", "size", "source_size", "target", copies.alias("copies")
    )


def repeat_documents(mix: DataFrame) -> DataFrame:
    """Explode the mix into one row per document copy, adding or overwriting a 1-based ``copy_no`` column."""
    exploded = mix.filter(F.col("copies") > 0).select(
        "document", F.explode(F.sequence(F.lit(1), "copies")).alias("number")
    )
    return exploded.select(
        F.col("document").withField("copy_no", F.col("number")).alias("copy")
    ).select("copy.*")


def _source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _size_class() -> Column:
    return F.length(F.bin("size"))


def _inclusion_probability() -> Column:
    return F.col("scale") * _size_class()


def _pareto_rank() -> Column:
    """Return q / (1 + q), where q is random odds over inclusion odds. Documents with guaranteed inclusion rank 0."""
    draw = F.col("draw")
    probability = F.least(_inclusion_probability(), F.lit(1.0))
    return (
        draw * (1 - probability) / (draw * (1 - probability) + probability * (1 - draw))
    )


def _with_weights(
    sources: DataFrame, weights: DataFrame | Sequence[float]
) -> DataFrame:
    if isinstance(weights, DataFrame):
        source_weights = weights.groupBy(_source_key()).agg(
            F.max("weight").cast("double").alias("weight")
        )
        return sources.join(source_weights, "origin", "left").fillna({"weight": 0.0})
    keyed_sources = sources.select(
        "*", F.lit(0).alias("corpus"), F.isnull("origin.source").alias("unnamed")
    )
    weight_index = (F.col("position") - 1) % len(weights)
    weight = F.get(
        F.lit([float(weight) for weight in weights]), weight_index.cast("int")
    )
    return with_row_number(keyed_sources, ["corpus"], ["unnamed", "origin"]).select(
        *sources.columns, weight.alias("weight")
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until uncapped sources use up the budget."""
    sources, metrics = materialize_with_metrics(
        sources, "sources", words=F.sum("source_size")
    )
    weight = F.col("weight")
    max_words = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = weight * level >= max_words
        capped_words, uncapped_weight = sources.agg(
            F.sum(F.when(is_capped, max_words)), F.sum(F.when(~is_capped, weight))
        ).first()
        next_level = (
            (budget * metrics["words"] - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(weight * level, max_words))
        level = next_level


def _build_sampling_plans(size_classes: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute each source's full ``epochs``, remaining ``sample_words`` and inclusion probability ``scale``.

    Each size class yields a candidate scale that fills the sample, assuming only the larger classes are always
    included. The maximum candidate is the one consistent with its assumption.
    """
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources = targets.select("origin", "source_size", "target", epochs.alias("epochs"))
    sources = sources.withColumn(
        "sample_words", F.col("target") - F.col("epochs") * F.col("source_size")
    )
    cumulative_window = Window.partitionBy("origin").orderBy("measure")
    guaranteed_words = F.col("source_size") - F.sum("words").over(cumulative_window)
    weighted_words = F.sum(F.col("words") * F.col("measure")).over(cumulative_window)
    candidate_scale = F.try_divide(
        F.col("sample_words") - guaranteed_words, weighted_words
    )
    candidates = size_classes.join(sources, "origin").withColumn(
        "scale", F.coalesce(candidate_scale, F.lit(0.0))
    )
    return candidates.groupBy(*sources.columns).agg(F.max("scale").alias("scale"))


def _compute_rank_cutoffs(doc_sizes: DataFrame, plans: DataFrame) -> DataFrame:
    """Compute ``last_rank``, the highest rank to include, for each source that needs a sample."""
    ranked = lookup(doc_sizes, plans, ["origin"]).filter(
        (F.col("size") > 0) & (F.col("sample_words") > 0)
    )
    # The bin count and rows per bin both grow with the square root of the source size.
    num_bins = F.ceil(F.sqrt("source_size") / 16)
    ranked = ranked.select(
        "origin",
        "size",
        "sample_words",
        _pareto_rank().alias("rank"),
        num_bins.alias("bins"),
    )
    ranked = ranked.withColumn("bin", F.floor(F.col("rank") * F.col("bins")))

    bin_window = Window.partitionBy("origin").orderBy("bin")
    histogram = ranked.groupBy("origin", "bin", "sample_words").agg(
        F.sum("size").alias("words"), F.max("rank").alias("highest")
    )
    histogram = histogram.select(
        "origin",
        "bin",
        "words",
        (
            F.col("sample_words") - F.sum("words").over(bin_window) + F.col("words")
        ).alias("lacking"),
        F.lag("highest").over(bin_window).alias("rank_before"),
    )
    cutoff_bins = histogram.filter(
        (F.col("lacking") > 0) & (F.col("lacking") <= F.col("words"))
    ).drop("words")

    cutoff_bin_rows = lookup(
        ranked, materialize(cutoff_bins, "bins"), ["origin", "bin"]
    )
    rank_groups = cutoff_bin_rows.groupBy("origin", "lacking", "rank_before", "rank")
    midpoint = (
        F.sum("words").over(Window.partitionBy("origin").orderBy("rank"))
        - F.col("words") / 2
    )
    included_rank = F.when(midpoint <= F.col("lacking"), F.col("rank")).otherwise(
        F.col("rank_before")
    )
    candidate_cutoffs = rank_groups.agg(F.sum("size").alias("words")).select(
        "origin", included_rank.alias("last_rank")
    )
    return candidate_cutoffs.groupBy("origin").agg(
        F.max("last_rank").alias("last_rank")
    )
