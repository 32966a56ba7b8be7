"""Recursive batch and streaming readers for folders of input files.

Every file is read regardless of its name, so files must be complete when they appear. Listing and reading both run
on the executors. Spark's built-in readers would skip empty files and names starting with ``_`` or ``.``, and would
hold the full file listing on a single machine. Paths are relative to the folder and unescaped.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from volute.operators.sizes import ROWS_PER_TASK, get_max_partition_bytes
from volute.sources import filesystem
from volute.sources.scratch import checkpoint

LISTING_SCHEMA = "path string, size_bytes bigint, modified_ns bigint"
_LISTING_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "size_bytes": pa.int64(), "modified_ns": pa.int64()}
)
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 4 << 20
# Extensions and magic bytes of the formats that are decompressed on read. These files are not splittable.
_COMPRESSION_MAGIC_BYTES = {
    "gz": b"\x1f\x8b",
    "bz2": b"BZh",
    "lz4": b"\x04\x22\x4d\x18",
    "zst": b"\x28\xb5\x2f\xfd",
}


def list_files(
    spark: SparkSession, folder: str, subfolder: str = "", parallel_depth: int = 2
) -> DataFrame:
    """List the ``path``, ``size_bytes`` and ``modified_ns`` of all files, or only those in ``subfolder``.

    Directories in the first ``parallel_depth`` levels are distributed across tasks. Each task then walks its
    subtrees one directory at a time. A missing ``subfolder`` produces an empty listing.
    """
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(f"There is no folder at {folder}")
    fs, root = filesystem.get_arrow_filesystem(spark, folder)

    def expand_folders(entries: DataFrame, recursive: bool) -> DataFrame:
        """Replace directory entries, identified by a null size, with their contents."""

        def list_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(batch["size_bytes"].is_valid()).cast(
                    _LISTING_ARROW_SCHEMA
                )
                infos = _walk(
                    fs,
                    batch["path"].filter(batch["size_bytes"].is_null()).to_pylist(),
                    recursive,
                )
                while chunk := [
                    (info.path, info.size, info.mtime_ns)
                    for info in islice(infos, _ENTRIES_PER_BATCH)
                ]:
                    yield pa.record_batch(
                        list(zip(*chunk)), schema=_LISTING_ARROW_SCHEMA
                    )

        return entries.mapInArrow(list_batches, LISTING_SCHEMA)

    root_entry = (
        F.lit(f"{root}/{subfolder}" if subfolder else root),
        *[F.lit(None).cast("long")] * 2,
    )
    entries = (
        spark.range(1, numPartitions=1)
        .select(*root_entry)
        .toDF(*_LISTING_ARROW_SCHEMA.names)
    )
    for _ in range(parallel_depth - bool(subfolder)):
        entries = expand_folders(entries, False).repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
    return expand_folders(entries, True).withColumn(
        "path", F.substr("path", F.lit(len(root) + 2))
    )


def read_lines(folder: str, files: DataFrame) -> DataFrame:
    """Read the listed files as ``(file_path, last_modified, block_start, serial, line)`` rows.

    Large files are split into blocks and read in parallel. ``serial`` is the 1-based line number within the block
    where the line starts. A ``last_modified`` column in the listing overrides the file modification times.
    """
    fs, root = filesystem.get_arrow_filesystem(files.sparkSession, folder)
    block_bytes = get_max_partition_bytes(files)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = (
                (row_index, chunk)
                for row_index, block in enumerate(
                    batch.drop_columns("last_modified").to_pylist()
                )
                for chunk in _read_line_chunks(
                    fs,
                    f"{root}/{block['path']}",
                    block["block_start"],
                    block["block_stop"],
                )
            )
            line_counts = np.zeros(len(batch), np.int64)
            for row_indices, texts in _batch_texts(chunks):
                lines = pc.split_pattern(texts, b"\n")
                line_numbers = []
                for row_index, count in zip(
                    row_indices, lines.value_lengths().to_pylist()
                ):
                    line_numbers.append(line_counts[row_index] + 1 + np.arange(count))
                    line_counts[row_index] += count
                metadata = (
                    batch.drop_columns("block_stop")
                    .take(row_indices)
                    .take(lines.value_parent_indices())
                )
                yield metadata.append_column(
                    "serial", np.concatenate(line_numbers)
                ).append_column("line", lines.values)

    if "last_modified" not in files.columns:
        files = files.withColumn(
            "last_modified", F.timestamp_micros(F.expr("modified_ns div 1000"))
        )
    is_splittable = ~F.substring_index("path", ".", -1).isin(*_COMPRESSION_MAGIC_BYTES)
    offsets = F.sequence(
        F.lit(0),
        F.when(is_splittable, F.col("size_bytes") - 1).otherwise(0),
        F.lit(block_bytes),
    )
    blocks = files.filter("size_bytes > 0").withColumn(
        "block_start", F.explode(offsets)
    )
    stop = F.least(F.col("block_start") + block_bytes, "size_bytes")
    blocks = blocks.select(
        "path",
        "last_modified",
        "block_start",
        F.when(is_splittable, stop).alias("block_stop"),
    )
    timestamp_type = dict(files.dtypes)["last_modified"]
    schema = f"path string, last_modified {timestamp_type}, block_start long, serial long, line binary"
    lines = _repartition_work(blocks).mapInArrow(read_batches, schema)
    line = F.col("line").cast("string")
    return lines.select(
        F.col("path").alias("file_path"),
        "last_modified",
        "block_start",
        "serial",
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("line"),
    )


def read_documents(folder: str, files: DataFrame) -> DataFrame:
    """Read each listed file into one row with its ``file_name`` and full text as ``content``."""
    fs, root = filesystem.get_arrow_filesystem(files.sparkSession, folder)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = (
                _read_file(fs, f"{root}/{path}") for path in batch["path"].to_pylist()
            )
            for row_indices, texts in _batch_texts(enumerate(contents)):
                yield pa.record_batch(
                    {"file_name": batch["path"].take(row_indices), "content": texts}
                )

    documents = _repartition_work(files.select("path")).mapInArrow(
        read_batches, "file_name string, content binary"
    )
    return documents.withColumn("content", F.col("content").cast("string"))


def stream_parquet(
    spark: SparkSession, folder: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a Parquet dataset as its files arrive. As usual, files prefixed with ``_`` or ``.`` are ignored."""
    # By default Spark ignores files more than a week older than the latest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d").schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(filesystem.escape_glob(folder), recursiveFileLookup=True)


@dataclass(frozen=True)
class Inbox:
    """A landing folder for incoming files. Each file is recorded once in a manifest, which is the streaming source."""

    spark: SparkSession
    folder: str
    subfolder: str = ""
    files_per_batch: int | None = None

    def note_arrivals(self, manifest_path: str) -> None:
        filesystem.make_folder(self.spark, manifest_path)
        manifest = self.spark.read.schema(LISTING_SCHEMA).parquet(
            filesystem.escape_glob(manifest_path)
        )
        new_files = checkpoint(
            list_files(self.spark, self.folder, self.subfolder).join(
                manifest, "path", "left_anti"
            )
        )
        if count := new_files.count():
            # Use as few tasks as possible: each ends with a partial manifest file that costs a whole micro-batch.
            num_partitions = math.ceil(count / ROWS_PER_TASK)
            entries = new_files.repartition(
                num_partitions, "path"
            ).sortWithinPartitions("modified_ns", "path")
            entries.write.option(
                "maxRecordsPerFile", self.files_per_batch or 0
            ).parquet(manifest_path, mode="append")

    def stream(self, manifest_path: str) -> DataFrame:
        """Stream existing files and those later added to the manifest, with the same schema as ``list_files``.

        A rate source that contributes no rows keeps triggering micro-batches while idle, so a job can poll for files.
        """
        self.note_arrivals(manifest_path)
        manifest = stream_parquet(
            self.spark,
            manifest_path,
            LISTING_SCHEMA,
            1 if self.files_per_batch else None,
        )
        rate_stream = self.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        heartbeat = rate_stream.filter(F.col("value") < 0).select(
            F.col("value").alias("size_bytes")
        )
        return manifest.unionByName(heartbeat, allowMissingColumns=True)


def _repartition_work(df: DataFrame) -> DataFrame:
    """Repartition with an explicit count, as Spark would size partitions by the tiny path rows, not the files."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *df.columns
    )


def _walk(fs: FileSystem, folders: list[str], recursive: bool) -> Iterator[FileInfo]:
    while folders:
        for entry in fs.get_file_info(
            FileSelector(folders.pop(), allow_not_found=True)
        ):
            if recursive and entry.type == FileType.Directory:
                folders.append(entry.path)
            elif entry.type in (FileType.File, FileType.Directory):
                yield entry


def _batch_texts(
    chunks: Iterator[tuple[int, bytes]],
) -> Iterator[tuple[list[int], pa.Array]]:
    """Group ``(row index, text)`` pairs into batches, flushing once a batch reaches ``_BYTES_PER_BATCH``."""
    row_indices, texts, batch_bytes = [], [], 0
    for row_index, text in chunks:
        if batch_bytes >= _BYTES_PER_BATCH:
            yield row_indices, pa.array(texts, pa.binary())
            row_indices, texts, batch_bytes = [], [], 0
        row_indices.append(row_index)
        texts.append(text)
        batch_bytes += len(text)
    if row_indices:
        yield row_indices, pa.array(texts, pa.binary())


def _open(fs: FileSystem, path: str) -> pa.NativeFile:
    if magic_bytes := _COMPRESSION_MAGIC_BYTES.get(path.rpartition(".")[2]):
        with fs.open_input_file(path) as file:
            if file.read(len(magic_bytes)) == magic_bytes:
                return fs.open_input_stream(path)
    return fs.open_input_file(path)


def _read_file(fs: FileSystem, path: str) -> bytes:
    with _open(fs, path) as file:
        return file.read()


def _read_line_chunks(
    fs: FileSystem, path: str, start: int, stop: int | None
) -> Iterator[bytes]:
    """Yield chunks of whole lines that begin in the byte range ``[start, stop)``, without the trailing newline."""
    with io.BufferedReader(_open(fs, path)) as file:
        position = start
        if start:
            file.seek(start - 1)
            position += len(file.readline()) - 1
        while (
            read_size := (
                _BYTES_PER_BATCH
                if stop is None
                else min(stop - position, _BYTES_PER_BATCH)
            )
        ) > 0:
            if not (chunk := file.read(read_size)):
                return
            if not chunk.endswith(b"\n"):
                chunk += file.readline()
            position += len(chunk)
            yield chunk.removesuffix(b"\n")
