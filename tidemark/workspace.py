"""Where jobs put the files they make: staging, exports, stream checkpoints, landing copies.

Everything goes below the shared folder the session names in ``spark.checkpoint.dir``, so
it is visible to every executor and survives the loss of one. A session without that
setting may only run locally; it then gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_DIRS: dict[int, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (``spark.checkpoint.dir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(spark.sparkContext)
    if key not in _LOCAL_DIRS:
        _LOCAL_DIRS[key] = tempfile.mkdtemp(prefix="tidemark-")
    return _LOCAL_DIRS[key]


def new_folder(spark: SparkSession, *parts: str) -> str:
    """A folder path no earlier run has used: ``<root>/tidemark/<parts>/<uuid>``."""
    return "/".join([shared_root(spark), "tidemark", *parts, uuid.uuid4().hex])


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme for Python-side file access in local tests."""
    if path.startswith("file://"):
        return path[len("file://") :]
    if path.startswith("file:"):
        return path[len("file:") :]
    return path
