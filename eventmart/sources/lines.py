"""Read and write line-delimited JSON files, which Spark can split natively."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.sources.landing import FileManifest
from eventmart.sources.scratch import materialize_measured

_BYTE_ORDER_MARK = "\ufeff"


def read_lines(manifest: FileManifest) -> DataFrame:
    """Return ``source_file`` and ``payload`` for every line, including empty ones. Compressed files are decompressed.

    File paths are collected to the driver to plan the scan, so split large backlogs with :meth:`FileManifest.in_groups`.
    """
    # Spark plans a scan from a list of paths and treats each as a glob pattern, so escape glob metacharacters.
    paths = [
        re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
        for (path,) in manifest.rows.select("source_file").collect()
    ]
    return as_lines(manifest.rows.sparkSession.read.text(paths, lineSep="\n"))


def as_lines(text_df: DataFrame) -> DataFrame:
    """Convert rows from Spark's text source to ``source_file`` and ``payload`` columns.

    Spark only strips the byte-order mark (BOM) from a file's first line. This strips it from every line, since
    files may have been concatenated.
    """
    # The path is a URI, where "+" is literal. Escape it so that url_decode does not turn it into a space.
    uri = F.col("_metadata.file_path")
    path = F.when(
        uri.contains("%"), F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
    ).otherwise(uri)
    line = F.col("value")
    payload = F.when(
        line.startswith(_BYTE_ORDER_MARK), F.ltrim(line, F.lit(_BYTE_ORDER_MARK))
    ).otherwise(line)
    return text_df.select(path.alias("source_file"), payload.alias("payload"))


def write_lines(records_df: DataFrame, output_dir: str) -> None:
    """Append text files to ``output_dir`` with one ``payload`` per line.

    A payload that starts with a byte-order mark is prefixed with a space so the mark is not stripped on read.
    """
    payload = F.col("payload")
    line = F.when(
        payload.startswith(_BYTE_ORDER_MARK), F.concat(F.lit(" "), payload)
    ).otherwise(payload)
    records_df.select(line).write.mode("append").text(output_dir)


def write_json_if_any(df: DataFrame, output_dir: str) -> DataFrame:
    """Write ``df`` as JSON to a new directory and read it back. The directory is not created if ``df`` is empty."""
    df, stats = materialize_measured(df, "export")
    if not stats["rows"]:
        return df
    df.write.json(output_dir)
    return df.sparkSession.read.schema(df.schema).json(output_dir)
