"""Binary file I/O for tasks, on any filesystem that Arrow supports: shared disks, HDFS, S3 or GCS."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem


@contextmanager
def new_file(folder_uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``name`` once the write completes.

    A failed attempt leaves a hidden file, which readers skip. A retry overwrites the entire target file.
    """
    filesystem, folder = FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{folder}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)
