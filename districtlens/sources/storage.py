"""Arrow-based file system utilities that work on both the driver and executors.

Paths are absolute local paths or URIs for any store that Arrow supports (HDFS, S3, GCS, Azure).
"""

import gzip
import re
import shutil
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from posixpath import dirname, join, normpath
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

COPY_BUFFER_BYTES = 8 * 1024 * 1024


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the file system for `path` and the path within that file system."""
    uri = re.fullmatch(
        r"(?P<scheme>[a-z][\w+.-]+):(?P<host>//[^/]*)?(?P<path>/.*)", path, re.S
    )
    if uri is None or uri["scheme"] == "file":
        return fs.LocalFileSystem(), uri["path"] if uri else path
    scheme = "s3" if uri["scheme"] == "s3a" else uri["scheme"]
    filesystem, root = fs.FileSystem.from_uri(f"{scheme}:{uri['host'] or '//'}/")
    return filesystem, root.rstrip("/") + uri["path"]


def normalise_path(path: str) -> str:
    """Normalise a fully qualified path to the format Spark uses."""
    prefix, fs_path = re.fullmatch(r"([^:]+:(?://[^/]+)?)/*(.*)", path, re.S).groups()
    return prefix + normpath(f"/{fs_path}")


def from_uri(uri: str) -> str:
    """Convert a percent-encoded URI to a normalised path."""
    return normalise_path(unquote(uri))


def list_input_files(df: DataFrame) -> list[str]:
    """Return the sorted paths of a DataFrame's input files."""
    return sorted(map(from_uri, df.inputFiles()))


def exists(path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.get_file_info(fs_path).type != fs.FileType.NotFound


def file_size(path: str) -> int:
    """Return the size of a file in bytes."""
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.get_file_info(fs_path).size


def get_file_signature(path: str) -> tuple[int, int]:
    """Return a file's size and modification time, used to detect rewrites."""
    filesystem, fs_path = resolve_filesystem(path)
    info = filesystem.get_file_info(fs_path)
    return info.size, info.mtime_ns


def list_directory(directory: str) -> list[str]:
    """Return the entry names directly under a directory, or an empty list if it does not exist."""
    filesystem, fs_path = resolve_filesystem(directory)
    entries = filesystem.get_file_info(fs.FileSelector(fs_path, allow_not_found=True))
    return [entry.base_name for entry in entries]


def open_input(path: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def open_stream(path: str) -> pa.NativeFile:
    """Open a file for sequential reads, inferring compression from its extension."""
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_input_stream(fs_path)


def open_output(path: str) -> pa.NativeFile:
    """Open a file for writing. The parent directory must exist."""
    filesystem, fs_path = resolve_filesystem(path)
    return filesystem.open_output_stream(fs_path, compression=None)


def move(source: str, target: str) -> None:
    """Move a completed file to its final path. Readers see the old or new content, never a mix."""
    filesystem, fs_path = resolve_filesystem(target)
    filesystem.create_dir(dirname(fs_path))
    filesystem.move(resolve_filesystem(source)[1], fs_path)


def concatenate_files(sources: Iterable[str], target: str) -> None:
    """Stream the source files, in order, into a new file."""
    with open_output(target) as output:
        for source in sources:
            with open_input(source) as input_file:
                shutil.copyfileobj(input_file, output, COPY_BUFFER_BYTES)


def read_text(path: str) -> str:
    """Read a small UTF-8 file into a string."""
    with open_input(path) as input_file:
        return input_file.read().decode()


def write_text(path: str, text: str) -> None:
    """Atomically write a small UTF-8 file, compressing it if the path ends in .gz."""
    filesystem, parent_dir = resolve_filesystem(dirname(path))
    filesystem.create_dir(parent_dir)
    temp_path = make_unique_path(dirname(path), "_draft-")
    with open_output(temp_path) as output:
        output.write(
            gzip.compress(text.encode()) if path.endswith(".gz") else text.encode()
        )
    move(temp_path, path)


def make_unique_path(directory: str, prefix: str = "") -> str:
    """Return a path under `directory` that is unique across runs and task attempts."""
    return join(directory, prefix + uuid.uuid4().hex)


@contextmanager
def staging_folder(beside: str) -> Iterator[str]:
    """Create a temporary staging directory next to `beside` and delete it on exit."""
    staging_dir = make_unique_path(dirname(beside.rstrip("/")), "_staging-")
    filesystem, fs_path = resolve_filesystem(staging_dir)
    filesystem.create_dir(fs_path)
    try:
        yield staging_dir
    finally:
        filesystem.delete_dir(fs_path)
