"""Journal in shared storage where sending tasks record their progress.

Spark commits a job's output only after the whole job succeeds, which is too late for irreversible
provider calls. Each batch's outcome is therefore journaled immediately. A retried task skips
journaled batches, and after a crash the entries are replayed into the ledger. The shared circuit
breaker stores its state in the same directory.
"""

import json
import logging
import os
import re
from typing import Any

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, SubTreeFileSystem

OUTCOMES = "outcomes"

_log = logging.getLogger(__name__)


class Journal:
    """A directory of JSON entries. Without a ``filesystem``, nothing is persisted."""

    def __init__(self, filesystem: FileSystem | None = None):
        self._folder = filesystem

    @classmethod
    def at(cls, path: str) -> "Journal":
        """Open a journal at a Spark-style path, or warn and return a no-op one if inaccessible."""
        path = re.sub(r"^file:(//)?", "", re.sub(r"^s3[an]:", "s3:", path))
        try:
            fs, base_dir = FileSystem.from_uri(
                path if ":/" in path else os.path.abspath(path)
            )
        except (pa.ArrowException, OSError) as error:
            _log.warning("No journal, so a crash repeats its whole wave: %s", error)
            return cls()
        return cls(fs).section(base_dir)

    def section(self, name: str) -> "Journal":
        """Return the journal for a subdirectory, creating the directory if needed."""
        if self._folder is None:
            return self
        self._folder.create_dir(name)
        return Journal(SubTreeFileSystem(name, self._folder))

    def names(self) -> set[str]:
        """Return the names of all entries."""
        if self._folder is None:
            return set()
        return {
            entry.base_name for entry in self._folder.get_file_info(FileSelector(""))
        }

    def write(self, name: str, value: Any) -> None:
        """Create or overwrite an entry."""
        if self._folder is not None:
            with self._folder.open_output_stream(name) as stream:
                stream.write(json.dumps(value).encode())

    def read(self, name: str, default: Any = None) -> Any:
        """Return an entry's value, or ``default`` if it is missing or partially written."""
        if self._folder is None:
            return default
        try:
            with self._folder.open_input_stream(name) as stream:
                return json.loads(stream.read())
        except (FileNotFoundError, ValueError):
            return default
