"""Read notebook files from disk or object storage into a DataFrame."""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    element_at,
    lit,
    make_valid_utf8,
    size,
    when,
)

from loadledger.operators.notebooks import MAIN_FOLDER
from loadledger.paths import to_arrow_uri


def read_notebook_tree(spark: SparkSession, root: str) -> DataFrame:
    """Read `root/<job>/[<subfolder>/]<file>` into job_name, folder, file_name and source_text.

    Files directly in a job's folder get the folder name 'main', and files directly under `root` are ignored.
    Spark's file sources skip empty files and names that start with `_` or `.`, so tasks use Arrow instead: they list
    the job folders, list each job's files, then read each file in full as UTF-8.
    """
    file_system, base_path = fs.FileSystem.from_uri(to_arrow_uri(spark, root))

    def list_paths(parents_df: DataFrame, directories: bool) -> DataFrame:
        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for folder in (
                path for batch in batches for path in batch["path"].to_pylist()
            ):
                entries = file_system.get_file_info(
                    fs.FileSelector(folder, recursive=not directories)
                )
                paths = [
                    entry.path
                    for entry in entries
                    if entry.type.name == ("Directory" if directories else "File")
                ]
                yield pa.record_batch({"path": pa.array(paths, pa.string())})

        # Paths are tiny but expensive to process, so fix the partition count to stop Spark coalescing by size.
        return parents_df.mapInArrow(list_entries, "path string").repartition(
            spark.sparkContext.defaultParallelism, "path"
        )

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with file_system.open_input_file(path) as file:
                path_parts = path.removeprefix(base_path).strip("/").split("/")
                yield pa.record_batch({"names": [path_parts], "content": [file.read()]})

    jobs_df = list_paths(
        spark.range(1, numPartitions=1).select(lit(base_path).alias("path")),
        directories=True,
    )
    files_df = list_paths(jobs_df, directories=False).mapInArrow(
        read_files, "names array<string>, content binary"
    )
    subfolder = array_join(F.slice("names", 2, size("names") - 2), "/")
    return files_df.select(
        element_at("names", 1).alias("job_name"),
        when(subfolder == "", MAIN_FOLDER).otherwise(subfolder).alias("folder"),
        element_at("names", -1).alias("file_name"),
        make_valid_utf8(col("content").cast("string")).alias("source_text"),
    )
