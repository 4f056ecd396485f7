"""Reader for database tables exported as CSV.

Files are UTF-8 with a header row. Booleans are ``t`` or ``f``, and null is an unquoted empty field. Empty strings and
strings containing commas, double quotes or newlines are double-quoted, with embedded quotes escaped by doubling.
Backslashes are not escape characters.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, into string columns named by the header.

    A malformed row fails the read. Multiline CSV files are not splittable, so export large tables
    as multiple files.
    """
    # Spark also applies nullValue to quoted fields, so use a unique sentinel to preserve empty strings.
    null_sentinel = uuid.uuid4().hex
    return spark.read.csv(
        path,
        multiLine=True,
        nullValue=null_sentinel,
        enforceSchema=False,
        mode="FAILFAST",
        **CSV_OPTIONS,
    )
