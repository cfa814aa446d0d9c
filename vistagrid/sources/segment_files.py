"""Segment record files: length-framed records, one raw frame per record.

A segment file is a sequence of records framed as in TFRecord files: an
8-byte little-endian length, a 4-byte masked CRC-32C of those 8 bytes, the
payload, and a 4-byte masked CRC-32C of the payload. Each payload is one raw
frame as a JSON object with the declared raw-frame fields (image bytes in
base64). Spark lists and reads the files (one task per file); an Arrow
function splits each file into records in file order, and ``from_json``
parses them on the JVM with the declared schema.
"""

from __future__ import annotations

import struct

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RAW_FRAME_DDL = (
    "timestamp_micros bigint, vehicle_pose array<double>, "
    "images array<struct<name:string,image:binary>>, "
    "calibrations array<struct<name:string,extrinsic:array<double>,intrinsic:array<double>>>"
)
RECORD_DDL = "path string, frame_no bigint, payload string, error string"


def _crc32c_table() -> list[int]:
    table = []
    for n in range(256):
        c = n
        for _ in range(8):
            c = (c >> 1) ^ 0x82F63B78 if c & 1 else c >> 1
        table.append(c)
    return table


_TABLE = _crc32c_table()


def crc32c(data: bytes) -> int:
    c = 0xFFFFFFFF
    for b in data:
        c = _TABLE[(c ^ b) & 0xFF] ^ (c >> 8)
    return c ^ 0xFFFFFFFF


def masked_crc(data: bytes) -> int:
    c = crc32c(data)
    return (((c >> 15) | (c << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def frame_records(payloads: list[bytes]) -> bytes:
    """The bytes of a segment file holding ``payloads`` in order."""
    out = bytearray()
    for p in payloads:
        head = struct.pack("<Q", len(p))
        out += head + struct.pack("<I", masked_crc(head)) + p + struct.pack("<I", masked_crc(p))
    return bytes(out)


def split_records(blob: bytes, check_payload: bool = False):
    """(payload, error) per record; a damaged tail gives one final error entry."""
    pos, n = 0, len(blob)
    while pos < n:
        if n - pos < 12:
            yield None, "truncated header"
            return
        head = blob[pos:pos + 8]
        (length,) = struct.unpack("<Q", head)
        (hcrc,) = struct.unpack("<I", blob[pos + 8:pos + 12])
        if hcrc != masked_crc(head):
            yield None, "bad length checksum"
            return
        end = pos + 12 + length
        if end + 4 > n:
            yield None, "truncated record"
            return
        payload = blob[pos + 12:end]
        if check_payload and struct.unpack("<I", blob[end:end + 4])[0] != masked_crc(payload):
            yield None, "bad payload checksum"
            return
        yield payload, None
        pos = end + 4


def _records(check_payload: bool):
    def run(batches):
        for batch in batches:
            paths, frame_nos, payloads, errors = [], [], [], []
            for path, content in zip(batch.column("path").to_pylist(),
                                     batch.column("content").to_pylist()):
                for i, (payload, err) in enumerate(split_records(content or b"", check_payload)):
                    paths.append(path)
                    frame_nos.append(i)
                    payloads.append(payload.decode("utf-8") if payload is not None else None)
                    errors.append(err)
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array(frame_nos, pa.int64()),
                 pa.array(payloads, pa.string()), pa.array(errors, pa.string())],
                names=["path", "frame_no", "payload", "error"])
    return run


def read_segments(spark: SparkSession, path: str, glob: str = "*.tfrecord",
                  check_payload: bool = False) -> tuple[DataFrame, DataFrame]:
    """(raw frames, damaged files) of the segment files under ``path``.

    Raw frames: segment (file name without extension), frame_no (position in
    the file) and the declared raw-frame fields. Damaged files: path and the
    reason reading stopped; the records before the damage are kept.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    records = files.mapInArrow(_records(check_payload), RECORD_DDL)
    good = records.filter(F.col("error").isNull())
    frames = good.select(
        F.regexp_extract("path", r"([^/]*?)(\.[^./]*)?$", 1).alias("segment"), "frame_no",
        F.from_json("payload", RAW_FRAME_DDL).alias("f")).select("segment", "frame_no", "f.*")
    damaged = records.filter(F.col("error").isNotNull()).select("path", "error")
    return frames, damaged


def to_payload_json() -> F.Column:
    """The JSON payload of a raw-frame row, as written into segment files."""
    return F.to_json(F.struct("timestamp_micros", "vehicle_pose", "images", "calibrations"))
