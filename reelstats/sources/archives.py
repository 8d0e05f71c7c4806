"""Zip exports: unpack the members of every archive into a line table once.

Spark has no zip codec and a zip is not splittable, so each archive is
unpacked by one Python task (``mapInArrow``) that streams its members in blocks
of whole lines.  The archives are first spread over as many tasks as there are
archives, exactly one per task.  Spark expressions split the blocks into
numbered lines and do all parsing after that.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator, Sequence
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RATINGS_MEMBER = "export/ratings.dat"
MOVIES_MEMBER = "export/movies.dat"
BLOCK_BYTES = 4 * 1024 * 1024  # text that a task hands to Spark at once
BROADCAST_PATHS_LIMIT = 1_000_000  # archive paths broadcast when numbering them


def _blocks(file: IO[bytes], size: int) -> Iterator[bytes]:
    """The file in pieces of whole lines, about ``size`` bytes each, without a piece's last line feed."""
    rest = b""
    while piece := file.read(size):
        lines, end, rest = (rest + piece).rpartition(b"\n")
        if end:
            yield lines
    if rest:
        yield rest


def _unpack(members: Sequence[str], size: int):
    wanted = set(members)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content"), strict=True):
                with zipfile.ZipFile(io.BytesIO(content.as_py())) as zf:
                    for member in zf.namelist():
                        if member not in wanted:
                            continue
                        first = 1
                        with zf.open(member) as file:
                            for block in _blocks(file, size):
                                text = block.decode("utf-8", errors="replace")
                                yield pa.RecordBatch.from_pydict({"path": [path.as_py()], "member": [member], "first": [first], "block": [text]})
                                first += block.count(b"\n") + 1

    return run


def unpack_archives(
    archives: DataFrame, members: Sequence[str] = (RATINGS_MEMBER, MOVIES_MEMBER), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """(path, member, line_no, line) for the wanted members of every archive."""
    paths = archives.select("path")
    count = max(1, paths.count())
    # Number the exports (a table of one path per archive) and send export i
    # to task i, so no task unpacks two archives.
    numbered = paths.withColumn("__task", F.row_number().over(Window.orderBy("path")) - 1)
    if count <= BROADCAST_PATHS_LIMIT:
        numbered = F.broadcast(numbered)
    zips = archives.select("path", "content").join(numbered, "path")
    spread = zips.repartitionById(count, F.col("__task").cast("int")).drop("__task")
    blocks = spread.mapInArrow(_unpack(list(members), block_bytes), "path string, member string, first long, block string")
    lines = blocks.select("path", "member", "first", F.posexplode(F.split("block", "\n", -1)).alias("pos", "line"))
    return lines.select("path", "member", (F.col("first") + F.col("pos")).alias("line_no"), "line")
