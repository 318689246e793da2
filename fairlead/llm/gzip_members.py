"""Read and write multi-member gzip files, with random access to members by byte range.

Both archives and their index use this format. Tasks access the files through PyArrow file systems,
so a folder may be on a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fairlead.session import shuffle_partitions

COMPRESSION_LEVEL = 3

# Size of a file region whose requested members are read by one task. Also the output batch size.
REGION_BYTES = 4 * 2**20

#: Schema of a member's location within a folder: file name and byte range.
RANGE_DDL = "struct<file: string, offset: long, length: long>"
RANGE_ARROW_TYPE = pa.struct(
    {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)


class GzipMemberWriter:
    """Write one task's gzip members to a temporary file, then rename it once complete.

    The final name includes a content digest. A retried task therefore either replaces the file with
    an identical one or writes a new file, so byte ranges that were already returned stay valid.
    """

    def __init__(self, folder: str) -> None:
        self._system, self._folder = _resolve_file_system(folder)
        self._draft = f"{self._folder}/.{uuid.uuid4().hex}.open"
        self._stream = self._system.open_output_stream(self._draft, compression=None)
        self._digest = hashlib.sha1()
        self._spans: list[tuple[int, int]] = []
        self.size = 0

    def append(self, content: bytes) -> None:
        """Compress ``content`` and append it as one gzip member."""
        member = gzip.compress(content, COMPRESSION_LEVEL, mtime=0)
        self._stream.write(member)
        self._digest.update(member)
        self._spans.append((self.size, len(member)))
        self.size += len(member)

    def publish(self, stem: str, suffix: str) -> pa.Array:
        """Close the file, move it to its final name and return each member's byte range."""
        self._stream.close()
        file_name = f"{stem}-{self._digest.hexdigest()[:16]}{suffix}"
        self._system.move(self._draft, f"{self._folder}/{file_name}")
        return pa.array([(file_name, *span) for span in self._spans], RANGE_ARROW_TYPE)


def repartition_by_file_region(df: DataFrame, range_col: str) -> DataFrame:
    """Repartition by the file region of ``range_col``, sorting partitions for sequential reads."""
    region = expr(f"{range_col}.offset DIV {REGION_BYTES}")
    num_partitions = shuffle_partitions(df.sparkSession)
    return df.repartition(
        num_partitions, f"{range_col}.file", region
    ).sortWithinPartitions(range_col)


def read_members(folder: str, ranges: pa.Array) -> Iterator[bytes]:
    """Yield the decompressed content of each range. Consecutive duplicates are read only once."""
    fs, path = _resolve_file_system(folder)
    for file_name, file_ranges in groupby(
        ranges.to_pylist(), key=lambda byte_range: byte_range["file"]
    ):
        with fs.open_input_file(f"{path}/{file_name}") as file:
            for byte_range, occurrences in groupby(file_ranges):
                content = gzip.decompress(
                    file.read_at(byte_range["length"], byte_range["offset"])
                )
                yield from (content for _ in occurrences)


def _resolve_file_system(folder: str) -> tuple[FileSystem, str]:
    """Return the file system and path for a Hadoop-style folder URI (not percent-encoded)."""
    return FileSystem.from_uri(quote(folder, safe="/:@"))
