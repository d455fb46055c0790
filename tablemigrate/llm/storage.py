"""Files that tasks write to and read from storage that all machines share."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow import fs
from pyspark.sql import SparkSession

from tablemigrate.session import ensure_checkpoint_dir, unique_suffix


def new_folder(spark: SparkSession, name: str) -> str:
    """A folder of its own for one run, inside the shared folder of the session."""
    return f"{ensure_checkpoint_dir(spark)}/{name}-{unique_suffix()}"


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI (``file:``, ``hdfs:``, ``s3:``, ``gs:``)."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/*", "file:///", uri) if ":" in uri else f"file://{uri}")


@contextmanager
def new_file(uri: str) -> Iterator:
    """An output stream whose file gets its name once it is complete.

    A task that dies leaves no file under the final name, and each attempt of a task
    should choose a name of its own; readers go by the list of files that Spark returns.
    """
    system, path = locate(uri)
    system.create_dir(path.rpartition("/")[0], recursive=True)
    with system.open_output_stream(f"{path}.partial") as out:
        yield out
    system.move(f"{path}.partial", path)
