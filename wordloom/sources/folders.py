"""Files and folders on any storage that Spark can read, through Spark's own file system API.

Only names and first lines come to the driver's memory.  Nothing here deletes what it did
not make: a folder that is replaced is moved aside.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import SparkSession

READERS = 16  # first lines fetched at a time


def _at(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where, where.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    where, fs = _at(spark, path)
    return bool(fs.exists(where))


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder; callers pass only what they made themselves."""
    where, fs = _at(spark, path)
    fs.delete(where, True)


def list_files(spark: SparkSession, paths: Sequence[str] | str, suffix: str) -> list[str]:
    """The files ending in `suffix` that `paths` name or hold directly, in name order.

    Paths may be patterns.  Names that begin with a dot or an underscore are left out.
    """
    found = []
    for path in [paths] if isinstance(paths, str) else paths:
        where, fs = _at(spark, path)
        matches = fs.globStatus(where)
        if not matches:
            raise FileNotFoundError(path)
        for match in matches:
            found += fs.listStatus(match.getPath()) if match.isDirectory() else [match]
    names = {f.getPath().toString(): f.getPath().getName() for f in found if f.isFile()}
    return sorted(path for path, name in names.items() if name.endswith(suffix) and name[0] not in "._")


def first_lines(spark: SparkSession, files: Sequence[str]) -> list[str | None]:
    """The first line with text of every UTF-8 file, without reading on; None for an empty file."""

    def first(path: str) -> str | None:
        where, fs = _at(spark, path)
        lines = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(fs.open(where), "UTF-8"))
        try:
            line = lines.readLine()
            while line is not None and not line.strip():
                line = lines.readLine()
            return line and line.removeprefix("\ufeff")
        finally:
            lines.close()

    with ThreadPoolExecutor(READERS) as pool:
        return list(pool.map(first, files))


@contextmanager
def new_folder(spark: SparkSession, out: str, replace: bool = True) -> Iterator[str]:
    """A folder to write a result to, which becomes `out` once the block has succeeded.

    Until then readers of `out` see the earlier result, and a job that fails leaves it as it
    was.  The earlier result is kept beside the new one under the name `out.old-...`.
    """
    out, mark = out.rstrip("/"), uuid.uuid4().hex[:12]
    if not replace and exists(spark, out):
        raise FileExistsError(out)
    staged = f"{out}.new-{mark}"
    try:
        yield staged
    except BaseException:
        remove(spark, staged)
        raise
    target, fs = _at(spark, out)
    path = spark._jvm.org.apache.hadoop.fs.Path
    if fs.exists(target) and not fs.rename(target, path(f"{out}.old-{mark}")):
        raise OSError(f"could not move {out} aside")
    if not fs.rename(path(staged), target):
        raise OSError(f"could not move {staged} to {out}")


def join_parts(spark: SparkSession, parts: str, target: str, head: str = "") -> None:
    """Write `head` and then all part files of the folder `parts`, in order, to one file.

    The bytes are streamed through a small buffer.
    """
    where, fs = _at(spark, target)
    names = [s.getPath() for s in fs.listStatus(_at(spark, parts)[0]) if s.getPath().getName().startswith("part-")]
    out = fs.create(where)
    try:
        out.write(bytearray(head.encode()))
        for part in sorted(names, key=lambda p: int(re.match(r"part-(\d+)", p.getName())[1])):
            lines = fs.open(part)
            try:
                spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes(lines, out, 1 << 20, False)
            finally:
                lines.close()
    finally:
        out.close()
