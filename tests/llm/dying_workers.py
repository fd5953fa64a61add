"""A PySpark daemon whose workers crash partway through writing a file on each task's first attempt."""

import os
from pathlib import Path

import pyarrow as pa
from pyspark import TaskContext, daemon

from loadledger.llm import storage
from loadledger.llm.storage import create

# Points to the directory where each crashing worker leaves an empty marker named after the file it was writing.
CRASH_DIR_ENV_VAR = "TEST_DEATHS_DIR"


def create_and_die(uri: str) -> pa.NativeFile:
    file = create(uri)
    if TaskContext.get().attemptNumber() == 0:
        # Write deliberately corrupt content to simulate a truncated file.
        file.write(b"cut off")
        file.close()
        Path(os.environ[CRASH_DIR_ENV_VAR], uri.rpartition("/")[2]).touch()
        os._exit(1)
    return file


if __name__ == "__main__":
    storage.create = create_and_die
    daemon.manager()
