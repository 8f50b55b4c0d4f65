"""Files that tasks write and read themselves, in the store that holds the cluster's shared folder.

A task writes under a name of its own and returns it. Only names that come back from finished tasks count, so a task
that is run again, or twice at once, leaves at most a file that nobody reads.
"""

from __future__ import annotations

import posixpath
import uuid

from pyarrow import NativeFile
from pyarrow.fs import FileSystem


def _located(name: str) -> tuple[FileSystem, str]:
    """The store and path of a file; addresses that only Hadoop knows are read as what they stand for."""
    for known, meant in (("s3a://", "s3://"), ("s3n://", "s3://"), ("dbfs:/", "/dbfs/")):
        if name.startswith(known):
            name = meant + name.removeprefix(known)
    return FileSystem.from_uri(name)


def create_file(folder: str, suffix: str) -> tuple[str, NativeFile]:
    """Open a new file in a folder given as a path or URI; returns its URI and the stream."""
    name = f"{folder}/{uuid.uuid4().hex}{suffix}"
    store, path = _located(name)
    store.create_dir(posixpath.dirname(path), recursive=True)
    return name, store.open_output_stream(path, compression=None)


def open_file(name: str) -> NativeFile:
    """Open a file for reading from any place in it."""
    store, path = _located(name)
    return store.open_input_file(path)
