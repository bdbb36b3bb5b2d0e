"""Landing zone helpers: read raw files, and write them out from tables of file contents."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    format_string,
    lit,
    regexp_extract,
    regexp_replace,
    url_encode,
)

from tuneloom.sources import files


def list_landed_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return one row per matching file under `folder`. `content` is read only if it is used."""
    reader = spark.read.format("binaryFile")
    return reader.options(recursiveFileLookup=True, pathGlobFilter=pattern).load(folder)


def extract_file_number(path: Column | str) -> Column:
    """Extract the numeric suffix of a file name such as `archive_17.tar.gz`, or null if absent."""
    return regexp_extract(path, r"((?<=_)-\d+|\d+)(\.[A-Za-z]+)*\z", 1).try_cast(
        "bigint"
    )


def get_executor_file_system(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified path to an Arrow file system and a path within it, for executor use.

    A path without a scheme is rejected because it would resolve to the executor's local disk.
    """
    scheme, _, rest = path.partition(":")
    if not rest or "/" in scheme:
        raise ValueError(f"A task needs a path with a scheme, not {path}.")
    # Map Hadoop's "s3a" scheme to Arrow's "s3"; the other schemes are the same in both.
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def open_on_executor(path: str) -> pa.NativeFile:
    """Open a landed file on an executor as a buffered input stream."""
    file_system, location = get_executor_file_system(path)
    return file_system.open_input_stream(
        location, compression=None, buffer_size=1 << 20
    )


def land_archives(archives: DataFrame, folder: str) -> None:
    """Write each row of a `listen_archives` table as the file `archive_<id>.tar.gz`."""
    name_col = format_string("archive_%d.tar.gz", "archive_id")
    _write_landing_files(archives, name_col, col("archive_bytes"), folder)


def land_playlist_files(
    playlist_files: DataFrame, folder: str, delivery_id: str = "all"
) -> None:
    """Write each row of a `playlist_files` table as `<row folder>/<delivery_id>/file_<id>.json`."""
    subfolder = regexp_replace(url_encode("folder"), r"\A[._]", "%$0")
    name_col = format_string(
        "%s/%s/file_%d.json", subfolder, lit(delivery_id), "file_id"
    )
    _write_landing_files(playlist_files, name_col, col("body").cast("binary"), folder)


def _write_landing_files(
    df: DataFrame, name_col: Column, content_col: Column, folder: str
) -> None:
    folder = files.qualify_path(df.sparkSession, folder)

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = get_executor_file_system(folder)
        for batch in batches:
            for file_name, file_content in zip(
                batch["name"].to_pylist(), batch["content"]
            ):
                path = f"{root}/{file_name}"
                file_system.create_dir(posixpath.dirname(path))
                with file_system.open_output_stream(path, compression=None) as file:
                    # Spark skips zero-byte files, so write empty content as a blank line.
                    file.write(file_content.as_buffer() or b"\n")
            yield batch.select(["name"])

    files.make_folder(df.sparkSession, folder)
    # File names are deterministic, so task retries are idempotent.
    written_df = df.select(
        name_col.alias("name"), content_col.alias("content")
    ).mapInArrow(write_files, "name string")
    written_df.write.format("noop").mode("append").save()
