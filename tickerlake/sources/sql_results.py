"""Read and write query results as CSV with a header. Values round-trip losslessly as strings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace

from tickerlake.sources import files

# Nulls are written as \N to distinguish them from empty strings. Strings that look like this marker are
# escaped with an extra backslash.
_CSV_OPTIONS = {
    "header": "true",
    "nullValue": r"\N",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_result(result: DataFrame, location: str) -> None:
    """Write a query result as CSV, overwriting any previous result at ``location``."""
    files.validate_output_dir(result.sparkSession, location)
    _regexp_replace_all_columns(result, r"^(\\+N)\z", r"\\$1").write.options(
        **_CSV_OPTIONS
    ).csv(location, "overwrite")


def read_result(spark: SparkSession, location: str) -> DataFrame:
    """Read a saved result with its original column names. All columns are nullable strings."""
    return _regexp_replace_all_columns(
        spark.read.options(**_CSV_OPTIONS).csv(location, multiLine=True),
        r"^\\(\\+N)\z",
        "$1",
    )


def _regexp_replace_all_columns(
    df: DataFrame, pattern: str, replacement: str
) -> DataFrame:
    renamed_df = df.toDF(*[f"cell_{position}" for position in range(len(df.columns))])
    columns = [
        regexp_replace(col(name).cast("string"), pattern, replacement)
        for name in renamed_df.columns
    ]
    return renamed_df.select(*columns).toDF(*df.columns)
