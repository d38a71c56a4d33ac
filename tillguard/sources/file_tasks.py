"""Executor-side operations to list, read, write and copy files in a drop folder."""

from __future__ import annotations

import codecs
import io
import posixpath
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import islice
from urllib.parse import quote

import pandas as pd
from pyarrow import NativeFile, fs
from pyspark import cloudpickle

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
PIECE_BYTES = 1 << 18


def open_folder(uri: str) -> fs.FileSystem:
    """Return an Arrow file system rooted at a fully qualified Hadoop URI."""
    scheme, location = uri.split(":", 1)
    if scheme == "file":
        return fs.SubTreeFileSystem(location, fs.LocalFileSystem())
    base_fs, path = fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES.get(scheme, scheme)}:{quote(location, safe='/:@')}"
    )
    return fs.SubTreeFileSystem(path, base_fs)


def top_entries(folder: fs.FileSystem, *_: object) -> Iterator[tuple[str]]:
    """Yield the name of each top-level entry in the folder."""
    return ((info.path,) for info in folder.get_file_info(fs.FileSelector("")))


def files_under(folder: fs.FileSystem, entry: str) -> Iterator[tuple[str, int, int]]:
    """Yield the path, size and modification time of every file at or below ``entry``."""
    file_infos = [folder.get_file_info(entry)]
    if file_infos[0].type == fs.FileType.Directory:
        file_infos = folder.get_file_info(fs.FileSelector(entry, recursive=True))
    return (
        (info.path, info.size, info.mtime_ns) for info in file_infos if info.is_file
    )


def text_stretch(
    folder: fs.FileSystem, path: str, start: int, length: int
) -> Iterator[tuple[str, str, bytes]]:
    """Read one split of a text file, yielding ``(path, header, chunk)`` tuples.

    The header is the file's first non-empty line. The chunks contain the complete lines that start in the byte range.
    """
    with io.BufferedReader(folder.open_input_file(path)) as stream:
        text_start = (
            len(codecs.BOM_UTF8)
            if stream.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
            else 0
        )
        stream.seek(text_start)
        header = next(
            filter(
                None, (line.removesuffix(b"\n").removesuffix(b"\r") for line in stream)
            ),
            b"",
        )
        stream.seek(max(start - 1, text_start))
        if start > text_start:
            stream.readline()
        while (remaining := start + length - stream.tell()) > 0 and (
            chunk := stream.read(min(remaining, PIECE_BYTES))
        ):
            yield path, header.decode(errors="replace"), (
                chunk if chunk.endswith(b"\n") else chunk + stream.readline()
            )


def write_file(
    folder: fs.FileSystem, path: str, content: bytes
) -> Iterator[tuple[str]]:
    """Write a file and yield its path."""
    with _open_output_stream(folder, path) as target:
        target.write(content)
    yield (path,)


def copy_file(
    folder: fs.FileSystem, path: str, target_uri: str, target_path: str
) -> Iterator[tuple[str]]:
    """Copy a file to another folder in chunks and yield its source path."""
    with folder.open_input_file(path) as source, _open_output_stream(
        open_folder(target_uri), target_path
    ) as target:
        while chunk := source.read(1 << 23):
            target.write(chunk)
    yield (path,)


def make_row_mapper(
    uri: str, action: Callable[..., Iterable[tuple]], batch_rows: int
) -> Callable:
    """Build a ``mapInPandas`` function that calls ``action(folder, *row)`` per row and emits the results in batches."""

    def map_partition(input_batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        folder = open_folder(uri)
        rows = (
            row
            for pdf in input_batches
            for row in pdf.itertuples(index=False, name=None)
        )
        results = (result for row in rows for result in action(folder, *row))
        while batch := list(islice(results, batch_rows)):
            yield pd.DataFrame(batch, dtype=object)

    return map_partition


def _open_output_stream(folder: fs.FileSystem, path: str) -> NativeFile:
    if posixpath.isabs(path) or ".." in path.split("/"):
        raise ValueError(f"{path!r} does not lie inside the folder")
    folder.base_fs.create_dir(posixpath.dirname(folder.base_path + path))
    return folder.open_output_stream(path, compression=None)


# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
