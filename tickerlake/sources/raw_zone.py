"""Read and write raw zone files as DataFrames with the slot key columns and ``body``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tickerlake.functions.slots import Zone, can_name_folder
from tickerlake.sources.trees import FileTree, repartition_by_path


def read_slots(
    spark: SparkSession, root: str, zone: Zone, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Read a zone's files under ``root``, optionally filtered to ``symbols``. Files outside the zone are ignored.

    Executors list and read the files. Keys are parsed from directory names, so filtering on them prunes files
    without opening them. Bodies are read as text because Spark's JSON source would overwrite each record's
    ``date`` with the ``date`` partition value, and would return partial results for a corrupt file.
    """
    tree, path = FileTree(spark, root), col("path")
    symbol_filter = (
        None
        if symbols is None
        else path.isin([zone.symbol_folder(lit(symbol)) for symbol in symbols])
    )
    body = tree.read(path, lambda source: source.read(), "binary").cast("string")
    return (
        repartition_by_path(tree.list_files(zone.folder, len(zone.keys), symbol_filter))
        .withColumns(zone.parse_path(path))
        .filter(col("fetch_date").isNotNull())
        .select(*zone.keys, body.alias("body"))
    )


def write_slots(slots_df: DataFrame, root: str, zone: Zone) -> int:
    """Overwrite only the files for the given slots and return the number of files written.

    Symbols that are not valid directory names are skipped; the ingest jobs report them. Storage errors fail the job.
    """
    symbol = col("symbol")
    files_df = slots_df.filter(can_name_folder(symbol)).select(
        zone.path(symbol).alias("path"), "body"
    )
    return FileTree(slots_df.sparkSession, root).write(files_df)
