"""Queries that run each corpus operator on its full input table in a data directory, with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventmart.llm.corpus import read_table
from eventmart.llm.decontamination import find_contamination
from eventmart.llm.html_text import extract_text
from eventmart.llm.language import identify_languages, train_language_model
from eventmart.llm.line_dedup import remove_repeated_lines
from eventmart.llm.mixing import mix_sources
from eventmart.llm.near_dedup import cluster_near_duplicates
from eventmart.llm.pii import detect_pii
from eventmart.llm.pii_labelers import BASE_KINDS, KINDS
from eventmart.llm.search import quantize, top_inner_products
from eventmart.llm.substring_dedup import remove_repeated_substrings
from eventmart.llm.toxicity import score_toxicity

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_THRESHOLD = 0.3


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words ``taken`` from each document for a mix of 150% of the corpus, capped at two epochs per source."""
    mix = mix_sources(
        read_table(spark, data_dir, "documents"),
        SOURCE_WEIGHTS,
        budget=1.5,
        max_epochs=2,
    )
    n_sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix.select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        n_sampled_words,
        "copies",
        "document.source",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A fifth of the documents are ``held_out`` from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = train_language_model(docs.filter(~held_out))
    return identify_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of every fiftieth embedding, by inner product after quantisation."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"), scale=256)
    return top_inner_products(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, with a count and digest of the matching items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    n_items = F.size("item_ids").cast("bigint")
    digest = F.sha2(F.array_join("item_ids", ","), 256)
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        n_items.alias("n_items"),
        digest.alias("items_sha256"),
        "contaminated",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. The labels of a quarter of the documents are ``held_out`` from training."""
    held_out = _in_fold(2, of=4)
    train_labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scores, _ = score_toxicity(read_table(spark, data_dir, "documents"), train_labels)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's base PII matches, plus the list of all its ``spans``."""
    detections, _ = detect_pii(read_table(spark, data_dir, "documents"))
    base_spans = F.filter("spans", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    digest = F.sha2(_format_spans(base_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_spans, BASE_KINDS),
        digest,
        _format_spans(F.col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and all visible text of each web page, formatted as lines."""
    return extract_text(read_table(spark, data_dir, "pages"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by 13-grams from earlier documents, and hash the remaining text."""
    deduplicated = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_words=13
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose sets of four-word shingles have a Jaccard similarity of at least 0.8."""
    return cluster_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=4, percent=80
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines that occur earlier in the corpus, whether individually or in runs."""
    deduplicated = remove_repeated_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), min_run=3
    )
    n_removed = F.size("removed_lines").cast("bigint").alias("n_removed")
    return deduplicated.select(
        "document.doc_id", "n_lines", n_removed, F.col("kept_text").alias("text")
    )


def _in_fold(fold: int, of: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % of == fold


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries, sorted by kind and then by start."""

    def with_sort_key(span: Column) -> Column:
        kind_index = F.array_position(F.lit(list(KINDS)), span["kind"])
        text = F.concat_ws(":", span["kind"], span["start"], span["end"])
        return F.struct(kind_index, span["start"], text.alias("text"))

    return F.array_join(F.sort_array(F.transform(spans, with_sort_key))["text"], ",")
