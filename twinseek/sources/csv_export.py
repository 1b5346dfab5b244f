"""Reading the question export from CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EXPORT_COLUMNS = ("id", "title", "body", "tags")

# Never matched by a field, so only empty unquoted fields read as null while
# quoted empty fields stay empty strings.
NULL_MARKER = "\u0000<null>\u0000"


def read_question_csv(spark: SparkSession, path_glob: str,
                      columns: tuple[str, ...] = EXPORT_COLUMNS) -> DataFrame:
    """Read a glob of CSV files with a header row, quoted multi-line fields and
    doubled-quote escapes, keeping ``columns`` by header name as strings.

    An empty unquoted field reads as null and a quoted empty field as ''.
    Multi-line files cannot be split, so the rows are spread over the
    cluster right after the scan.
    """
    df = (spark.read
          .option("header", "true")
          .option("multiLine", "true")
          .option("quote", '"')
          .option("escape", '"')
          .option("inferSchema", "false")
          .option("mode", "PERMISSIVE")
          .option("ignoreLeadingWhiteSpace", "false")
          .option("ignoreTrailingWhiteSpace", "false")
          .option("nullValue", NULL_MARKER)
          .csv(path_glob))
    return df.select(*[F.col(c).cast("string").alias(c) for c in columns])
