"""Five-stage pipeline that turns raw documents into a training data mix.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the columns of ``docs``, including any extra columns. Empty input produces empty output at every stage.
Language and contamination are evaluated per row, even when ``doc_id`` is null or duplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventmart.llm.corpus import read_table, row_key, materialize
from eventmart.llm.decontamination import find_contamination
from eventmart.llm.language import has_letter, identify_languages, train_language_model
from eventmart.llm.line_dedup import remove_repeated_lines
from eventmart.llm.mixing import mix_sources, repeat_documents
from eventmart.llm.near_dedup import cluster_near_duplicates
from eventmart.llm.queries import SOURCE_WEIGHTS
from eventmart.sources.scratch import scratch_path, scratch_scope

MIN_LANGUAGE_SCORE = 0.5


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or has a low language identification score.

    The model is trained on the ``lang`` labels. If they are all null, every document containing a letter is kept.
    """
    model = train_language_model(docs)
    if not model.languages:
        return docs.filter(has_letter())
    return _drop_rejected(
        docs,
        identify_languages(docs, model, keyed=True).filter(
            F.col("score") < MIN_LANGUAGE_SCORE
        ),
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines and runs of lines, keeping the first occurrence, and drop documents this leaves blank."""
    has_removed_lines = F.size("removed_lines") > 0
    cleaned = remove_repeated_lines(docs).filter(
        ~has_removed_lines | F.col("kept_text").rlike(r"\S")
    )
    document = F.col("document").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        length = F.when(has_removed_lines, F.length("kept_text")).otherwise(
            F.col("document.n_chars")
        )
        document = document.withField("n_chars", length)
    return cleaned.select(document.alias("document")).select("document.*")


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the smallest ID per near-duplicate cluster (five-word shingles, 0.8 similarity threshold).

    Rows sharing an ID are treated as one document. Texts with no words and rows with a null ID never match and are kept.
    """
    clusters = cluster_near_duplicates(docs, shingle_words=5, percent=80)
    id_counts = clusters.filter(F.isnotnull("doc_id")).groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(
        id_counts.filter(~F.col("kept") | (F.col("count") > 1)).drop("count"), "surplus"
    )
    keyed_docs = docs.select("doc_id", F.struct("*").alias("document"))
    duplicate_rows = keyed_docs.join(
        materialize(duplicate_ids.filter("kept"), "repeated"), "doc_id", "left_semi"
    )
    # Spark applies the window group limit per task before the shuffle, so no task receives every duplicate of an ID.
    row_num = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.xxhash64("document.text"))
    )
    deduplicated = (
        duplicate_rows.withColumn("place", row_num)
        .filter(F.col("place") == 1)
        .drop("place")
    )
    return (
        keyed_docs.join(duplicate_ids, "doc_id", "left_anti")
        .unionByName(deduplicated)
        .select("document.*")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words covered by benchmark n-grams. Texts with no words are kept."""
    contamination = find_contamination(
        docs, read_table(spark, sf_dir, "benchmark"), keyed=True
    )
    return _drop_rejected(docs, contamination.filter("contaminated"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to the source weights, numbering copies with ``copy_no``. Texts with no words are excluded."""
    return repeat_documents(mix_sources(docs, SOURCE_WEIGHTS))


STAGES = [
    ("language_id", keep_identified_languages),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is written as Parquet to the shared scratch directory, then its intermediate tables are removed.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        with scratch_scope(spark):
            result = stage(spark, docs, sf_dir)
            result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs


def _drop_rejected(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join on the rejected keys, materialized so Spark knows their size and broadcasts them only if small."""
    keyed_docs = docs.select(row_key().alias("key"), F.struct("*").alias("document"))
    return keyed_docs.join(
        materialize(rejected.select("key"), "rejected"), "key", "left_anti"
    ).select("document.*")
