"""Read and write WARC 1.1 files as DataFrames of records."""

import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from itertools import chain, groupby, islice
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, lit, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from sector_signals.llm.direct_files import direct_uri
from sector_signals.llm.portions import batch_by_size
from sector_signals.sources.files import HadoopFiles

LINE_END = "\r\n"

RECORD_SCHEMA = pa.schema(
    {
        "record_id": pa.string(),
        "record_type": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "stated_digest": pa.string(),
        "head": pa.string(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "error": pa.string(),
    }
)

_FIELD_TO_COLUMN = {
    "warc-record-id": "record_id",
    "warc-type": "record_type",
    "warc-refers-to": "refers_to",
    "warc-target-uri": "target_uri",
    "warc-date": "date",
    "warc-payload-digest": "stated_digest",
    "content-type": "content_type",
    "content-length": "content_length",
}
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_VERSION_LINE = re.compile(rb"WARC/\d+\.\d+\s*\Z")
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_COMPRESSED_CHUNK_BYTES = 1 << 13
_BUFFER_BYTES = 1 << 16
_RANGE_BYTES = 8 << 20
_MAX_BLOCK_BYTES = 2**31 - 1
_BATCH_BYTES = 4 << 20
_RECORD_BYTES = 4 << 10


def serialize_record(headers: Mapping[str, Column | str], block: Column) -> Column:
    """Serialize ``headers`` and the binary ``block`` as a WARC record, omitting null headers."""
    all_headers = {**headers, "Content-Length": octet_length(block)}
    lines = [
        concat(lit(f"{name}: "), lit(value)) for name, value in all_headers.items()
    ]
    header_text = concat_ws(LINE_END, lit("WARC/1.1"), *lines, lit(LINE_END))
    return concat(header_text.cast("binary"), block, lit((2 * LINE_END).encode()))


def write_records(
    groups: DataFrame, folder: str, groups_per_file: int, compression_level: int
) -> None:
    """Write each row's ``records`` array to ``.warc.gz`` files in a new folder, one gzip member per record.

    Uses Spark's own writer, so any file system Spark supports works and task retries do not create duplicates.
    """

    def compress_row(records: list[bytes]) -> bytes:
        members = b"".join(
            zlib.compress(record, compression_level, _GZIP_WBITS) for record in records
        )
        # A member under 16 MiB ends in a zero byte. Drop it, since the writer adds it back as the row separator.
        return (
            members + zlib.compress(b"", wbits=_GZIP_WBITS) if members[-1] else members
        )[:-1]

    def compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "line": pa.array(
                        [compress_row(row.as_py()) for row in batch["records"]],
                        pa.binary(),
                    )
                }
            )

    lines = (
        groups.select("records")
        .mapInArrow(compress_batches, "line binary")
        .select(col("line").cast("string"))
    )
    lines.write.option("maxRecordsPerFile", groups_per_file).text(
        folder, compression="none", lineSep="\0"
    )
    files = HadoopFiles(groups.sparkSession)
    for name in files.names(folder):
        if name.startswith("part-"):
            files.rename(f"{folder}/{name}", f"{name.removesuffix('.txt')}.warc.gz")


def read_records(
    spark: SparkSession,
    location: str,
    keep_payloads: bool = True,
    whole_file_bytes: int = 64 << 20,
) -> DataFrame:
    """Read the plain or gzipped WARC files at ``location``, returning one row per record.

    Spark loads files of up to ``whole_file_bytes`` in full. Larger files, of any size, are read by the task in byte
    ranges with the same result, so they must be on a file system that PyArrow can access.

    ``head`` holds the HTTP start line and headers, or the text of a WARC fields block. ``payload`` holds the rest, as
    transferred. Its length and SHA-1 are computed even when payloads are not kept. A record without an ID is
    identified by its file path and index.

    Each corrupt section yields one row with ``record_type`` set to ``damaged`` and the cause in ``error``. Reading
    resumes at the next gzip member or version line, so a record embedded in a corrupt one may be parsed as real.
    """

    def read_file(path: str, content: bytes | None) -> Iterator[dict]:
        with _open_file(path) if content is None else io.BytesIO(content) as file:
            yield from _read_file_records(path, file, keep_payloads)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            file for batch in batches for file in zip(batch["path"], batch["content"])
        )
        rows = chain.from_iterable(
            read_file(path.as_py(), content.as_py()) for path, content in files
        )
        for row_batch in batch_by_size(
            rows,
            _BATCH_BYTES,
            lambda row: _RECORD_BYTES + len(row.get("payload") or b""),
        ):
            yield pa.RecordBatch.from_pylist(row_batch, RECORD_SCHEMA)

    files_df = spark.read.format("binaryFile").load(location)
    is_small = col("length") <= whole_file_bytes
    small_df = files_df.where(is_small).select("path", "content")
    large_df = files_df.where(~is_small).select("path")
    return small_df.unionByName(large_df, allowMissingColumns=True).mapInArrow(
        parse, from_arrow_schema(RECORD_SCHEMA)
    )


def _open_file(path: str) -> BinaryIO:
    filesystem, fs_path = fs.FileSystem.from_uri(direct_uri(path))
    return io.BufferedReader(filesystem.open_input_file(fs_path), _RANGE_BYTES)


class _GzipMemberReader(io.RawIOBase):
    """Reader for concatenated gzip members. A corrupt member raises once, then reading resumes at the next one."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._length = file.seek(0, io.SEEK_END)
        self._begin(0)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = b""
        while not chunk and self._start < self._length:
            try:
                chunk = self._inflate(len(buffer))
            except zlib.error:
                self._begin(self._next_member())
                raise
        buffer[: len(chunk)] = chunk
        return len(chunk)

    def _begin(self, start: int) -> None:
        self._start = self._offset = start
        self._member = zlib.decompressobj(_GZIP_WBITS)

    def _packed_at(self, offset: int) -> bytes:
        self._file.seek(offset)
        return self._file.read(_COMPRESSED_CHUNK_BYTES)

    def _next_member(self) -> int:
        for offset in range(
            self._start + 1, self._length, _COMPRESSED_CHUNK_BYTES - len(_GZIP_MAGIC)
        ):
            if (magic_index := self._packed_at(offset).find(_GZIP_MAGIC)) >= 0:
                return offset + magic_index
        return self._length

    def _inflate(self, max_bytes: int) -> bytearray:
        """Decompress the member's next ``max_bytes``, or a shorter remainder once its checksum is verified."""
        chunk, member = bytearray(), self._member
        while len(chunk) < max_bytes and not member.eof:
            if not (compressed := self._packed_at(self._offset)):
                raise zlib.error("A gzip member is cut off.")
            chunk += member.decompress(compressed, max_bytes - len(chunk))
            self._offset += len(compressed) - len(
                member.unused_data if member.eof else member.unconsumed_tail
            )
        if member.eof:
            self._begin(self._offset)
        return chunk


def _read_file_records(
    path: str, file: BinaryIO, keep_payloads: bool
) -> Iterator[dict]:
    magic = file.read(len(b"WARC/"))
    file.seek(0)
    is_gzipped = magic.startswith(_GZIP_MAGIC) or (
        path.endswith(".gz") and magic != b"WARC/"
    )
    stream = (
        io.BufferedReader(_GzipMemberReader(file), _BUFFER_BYTES)
        if is_gzipped
        else file
    )
    groups = groupby(
        _read_stream_records(stream, keep_payloads), lambda row: "error" in row
    )
    rows = chain.from_iterable(
        islice(group, 1) if is_corrupt else group for is_corrupt, group in groups
    )
    return ({"record_id": f"{path}#{index}"} | row for index, row in enumerate(rows))


def _read_stream_records(stream: BinaryIO, keep_payloads: bool) -> Iterator[dict]:
    corrupt_row = {"record_type": "damaged", "concurrent_to": []}
    while True:
        try:
            if not (line := stream.readline()):
                return
            version_match = _VERSION_LINE.search(line)
            if (line[: version_match.start()] if version_match else line).strip():
                yield corrupt_row | {"error": "Expected the start of a record."}
            if version_match:
                yield _read_next_record(stream, keep_payloads)
        except (ValueError, zlib.error) as error:
            yield corrupt_row | {"error": str(error)}


def _read_block(stream: BinaryIO, length: int) -> bytes:
    if not 0 <= length <= _MAX_BLOCK_BYTES:
        raise ValueError("A record has no usable length.")
    block = stream.read(length)
    terminator = stream.read(len(LINE_END))
    if len(block) < length or terminator.strip(LINE_END.encode()):
        # Rewind, since the bytes just read may contain subsequent records.
        if stream.seekable():
            stream.seek(-len(block) - len(terminator), io.SEEK_CUR)
        raise ValueError("A record is cut off, or has a wrong length.")
    return block


def _read_next_record(stream: BinaryIO, keep_payload: bool) -> dict:
    header_lines, row = [], {"concurrent_to": []}
    while (line := stream.readline()).strip(b"\r\n"):
        header_lines.append(line)
    for field in _HEADER_CONTINUATION.sub(
        " ", b"".join(header_lines).decode(errors="replace")
    ).split("\n"):
        name, _, value = field.partition(":")
        if (name := name.lower()) == "warc-concurrent-to":
            row["concurrent_to"].append(value.strip())
        elif name in _FIELD_TO_COLUMN:
            row[_FIELD_TO_COLUMN[name]] = value.strip()
    payload = _read_block(stream, int(row.get("content_length", -1)))
    content_type = row.get("content_type", "")
    if content_type.startswith("application/http"):
        http_head, payload = [*_BLANK_LINE.split(payload, maxsplit=1), b""][:2]
        row["head"] = http_head.decode(errors="replace")
    elif content_type.startswith("application/warc-fields"):
        row["head"], payload = payload.decode(errors="replace"), b""
    if payload or row.get("record_type") in ("response", "resource"):
        row |= {
            "payload_bytes": len(payload),
            "payload_digest": hashlib.sha1(payload).hexdigest(),
        }
        row["payload"] = payload if keep_payload else None
    return row
