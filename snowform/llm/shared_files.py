"""Files that tasks write to, and read from, storage that all executors share.

A task writes under a temporary name and renames the file when it is whole.  Names
follow from a file's place in the table, so a task that runs again replaces its own
file with the same content.  The written manifest is the commit: readers take only
the files that it lists.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri) if "://" in uri or uri.startswith("file:") else (fs.LocalFileSystem(), uri)


@contextmanager
def new_file(folder: str, name: str) -> Iterator:
    store, path = _open_folder(folder)
    store.create_dir(path, recursive=True)
    temporary = f"{path}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(temporary, compression=None) as out:
        yield out
    store.move(temporary, f"{path}/{name}")


@contextmanager
def existing_file(folder: str, name: str) -> Iterator:
    store, path = _open_folder(folder)
    with store.open_input_file(f"{path}/{name}") as file:
        yield file
