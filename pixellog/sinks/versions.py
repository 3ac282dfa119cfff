"""Versioned outputs: replace a table without deleting anything.

An output path is a folder of versions plus a pointer file. Each write goes
to a new version folder (``v=<UTC time>-<id>``), and only after Spark has
committed it is the pointer ``_CURRENT`` replaced, atomically, to name it.
Readers follow the pointer, so they see either the old or the new version,
never a half-written one. Earlier versions stay where they are; pruning them
is left to the data's retention policy.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pixellog.sinks.files import file_exists, folder_is_empty, read_bytes, write_bytes

POINTER = "_CURRENT"


def new_version(path: str) -> str:
    """A fresh version folder under ``path`` (not yet current).

    A folder that already holds other files but no pointer is not an output
    of this library; writing into it is refused.
    """
    if not is_versioned(path) and not folder_is_empty(path):
        raise FileExistsError(f"refusing to write into {path}: not a versioned output")
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{path.rstrip('/')}/v={stamp}-{uuid.uuid4().hex[:8]}"


def publish(path: str, version: str) -> None:
    """Make ``version`` the current version of ``path``."""
    name = version.rstrip("/").rsplit("/", 1)[-1]
    write_bytes(f"{path.rstrip('/')}/{POINTER}", name.encode("utf-8"))


def is_versioned(path: str) -> bool:
    """Whether ``path`` is a versioned output with a current version."""
    return file_exists(f"{path.rstrip('/')}/{POINTER}")


def current(path: str) -> str:
    """The folder of the current version of ``path``."""
    name = read_bytes(f"{path.rstrip('/')}/{POINTER}").decode("utf-8").strip()
    return f"{path.rstrip('/')}/{name}"
