"""Binary files that tasks write to, and read from, the shared file system.

A task writes each file under a name of its own and reports it in its output
rows; the stored manifest of those rows says which files count. A task that is
run again, or twice, leaves at most a file that no manifest names.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyarrow import fs
from pyspark.sql import DataFrame


def write_new(folder: str, suffix: str, parts: Iterable[bytes]) -> str:
    """Write ``parts`` to a new file in ``folder`` (a path or URI) and return its name."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = uuid.uuid4().hex + suffix
    with system.open_output_stream(f"{path}/{name}", compression=None) as out:
        for part in parts:
            out.write(part)
    return name


def open_file(folder: str, name: str):
    """A seekable reader of ``name`` in ``folder``."""
    system, path = fs.FileSystem.from_uri(folder)
    return system.open_input_file(f"{path}/{name}")


def spread(manifest: DataFrame) -> DataFrame:
    """``manifest`` over as many tasks as a shuffle has: its rows are few and small, the files they name are not."""
    return manifest.repartition(int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions")), "name")
