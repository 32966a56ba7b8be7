"""File and path utilities backed by the Hadoop file systems that Spark is configured with."""

import re
import uuid
from bisect import bisect_left
from collections.abc import Callable
from contextlib import closing
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and authority, without URL encoding."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_path(spark, path)
    return filesystem.exists(hadoop_path)


def get_arrow_filesystem(spark: SparkSession, path: str) -> tuple[FileSystem, str]:
    """Resolve ``path`` to an Arrow file system and a path within it, which can be passed to Python tasks."""
    uri = re.sub(r"^s3a:", "s3:", qualify_path(spark, path))
    return FileSystem.from_uri(quote(uri, safe="/:@"))


def get_file_fingerprint(spark: SparkSession, path: str) -> str | None:
    """Return the size and modification time of a file or folder, or None if it does not exist."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    if not filesystem.exists(hadoop_path):
        return None
    status = filesystem.getFileStatus(hadoop_path)
    return f"{status.getLen()} bytes at {status.getModificationTime()}"


def make_folder(spark: SparkSession, path: str) -> None:
    filesystem, hadoop_path = _resolve_path(spark, path)
    filesystem.mkdirs(hadoop_path)


def read_text(spark: SparkSession, path: str) -> str:
    """Read the entire contents of a small text file."""
    filesystem, hadoop_path = _resolve_path(spark, path)
    with closing(filesystem.open(hadoop_path)) as file:
        return file.readAllBytes().decode()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, raising ``FileExistsError`` if it already exists."""
    filesystem, target_path = _resolve_path(spark, path)
    temp_path = target_path.suffix(f".{uuid.uuid4().hex}.draft")
    with closing(filesystem.create(temp_path)) as file:
        file.write(text.encode())
    if filesystem.exists(target_path) or not filesystem.rename(temp_path, target_path):
        raise FileExistsError(f"Another writer has created {path}")


def find_last_sequence_number(
    spark: SparkSession, path_of: Callable[[int], str]
) -> int:
    """Return the last number in a gapless file sequence starting at 1, or 0. Uses binary search to avoid a listing."""
    upper_bound = 1
    while exists(spark, path_of(upper_bound)):
        upper_bound *= 2
    return (
        bisect_left(
            range(upper_bound),
            True,
            upper_bound // 2 + 1,
            key=lambda n: not exists(spark, path_of(n)),
        )
        - 1
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so readers that accept patterns treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def matching(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob pattern. Intended for small listings."""
    filesystem, glob = _resolve_path(spark, f"{escape_glob(folder)}/{pattern}")
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(glob) or ()
    )
