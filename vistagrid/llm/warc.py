"""WARC web archives as a Spark data source.

``read_warc`` plans its partitions from the listed files and reads each file
record by record. The headers of a record come first. Conditions on them, such
as a record type or an address, are checked at this point, and the payload of a
record that fails them, or that nobody asked for, is passed over: it is neither
decompressed nor kept. In plain files that is a jump to the next
record. In compressed files each record is a gzip member of its own, whose
optional ``sl`` field tells its length; without it, the member is decompressed
to find its end.

``write_warc`` stores records in such members. All files of a write appear
when the whole job has ended well.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition,
                                    WriterCommitMessage)

from vistagrid.sources.file_io import filesystem

#: Columns that are headers of a record, by the header's name in lower case.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "date": "warc-date", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long, payload binary"

#: Bytes of archives that one task reads at least, if there are so many.
TASK_BYTES = 8 << 20
#: Bytes fetched at a time, and payload bytes and records after which a batch ends.
PIECE_BYTES = 1 << 16
BATCH_BYTES = 16 << 20
BATCH_ROWS = 2000

GZIP = b"\x1f\x8b"
END_OF_HEADERS = b"\r\n\r\n"
IDENTICAL = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


class _Pieces:
    """Bytes that are fetched (and decompressed) as far as somebody needs them."""

    def __init__(self, stream: pa.NativeFile, at: int):
        self.stream, self.at, self.data = stream, at, bytearray()
        stream.seek(at)
        start = stream.read(PIECE_BYTES)
        self.empty = not start.strip(b"\r\n")
        self.inflate = zlib.decompressobj(31) if start[:2] == GZIP else None
        # FLG bit 2 announces extra fields; the first one tells the member's length.
        self.member_bytes = (struct.unpack_from("<I", start, 16)[0]
                             if self.inflate and start[3] & 4 and start[12:14] == b"sl" else None)
        self._add(start)

    def _add(self, piece: bytes) -> None:
        self.data += self.inflate.decompress(piece) if self.inflate else piece

    def _fetch(self) -> bool:
        """Fetch one more piece; false at the end of the member or file."""
        if self.inflate and self.inflate.eof:
            return False
        piece = self.stream.read(PIECE_BYTES)
        if piece:
            self._add(piece)
        return bool(piece)

    def find(self, mark: bytes, start: int) -> int:
        """Position behind the next ``mark``."""
        seen = start
        while (found := self.data.find(mark, seen)) < 0:
            seen = max(start, len(self.data) - len(mark))
            if not self._fetch():
                raise ValueError(f"record at byte {self.at} has no end of headers")
        return found + len(mark)

    def slice(self, start: int, end: int) -> bytes:
        while len(self.data) < end:
            if not self._fetch():
                raise ValueError(f"record at byte {self.at} is cut short")
        while self.inflate and self._fetch():  # the checksum stands behind the last byte
            pass
        return bytes(self.data[start:end])

    def next_record(self, end: int) -> int:
        """Where the record behind this one starts, given where this one ends."""
        if not self.inflate:
            return self.at + end
        if self.member_bytes:
            return self.at + self.member_bytes
        while self._fetch():
            self.data.clear()
        return self.stream.tell() - len(self.inflate.unused_data)


def _parse_headers(lines: bytes) -> dict[str, str]:
    """Headers by lower-case name; the first line is the version or status."""
    unfolded = lines.decode("utf-8", "replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    pairs = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, colon, value in pairs if colon}


def _read_records(stream: pa.NativeFile, wanted, columns: list[str]) -> Iterator[dict]:
    """The asked columns of every record whose headers pass ``wanted``."""
    at, size = 0, stream.size()
    while at < size:
        pieces = _Pieces(stream, at)
        if pieces.empty:
            at += PIECE_BYTES
            continue
        start = len(pieces.data) - len(pieces.data.lstrip(b"\r\n"))
        block = pieces.find(END_OF_HEADERS, start)
        headers = _parse_headers(bytes(pieces.data[start:block]))
        end = block + int(headers["content-length"])
        record = {name: headers.get(header) for name, header in HEADERS.items()}
        for name in ("record_id", "refers_to"):
            record[name] = record[name] and record[name].strip("<>")
        if wanted(record):
            body, declared = block, None
            if "payload_bytes" in columns or "payload" in columns:
                if headers.get("content-type", "").startswith("application/http") and end > block:
                    body = pieces.find(END_OF_HEADERS, block)
                    declared = _parse_headers(bytes(pieces.data[block:body])).get("content-length")
                revisit = record["record_type"] == "revisit"
                record["payload_bytes"] = int(declared) if revisit and declared else end - body
                record["payload"] = pieces.slice(body, end) if "payload" in columns and not revisit else None
            yield {name: record[name] for name in columns}
        at = pieces.next_record(end)


class _Reader(DataSourceReader):
    def __init__(self, schema, options):
        self.columns, self.path = schema.fieldNames(), options["path"]
        self.task_bytes = int(options.get("taskBytes", TASK_BYTES))
        # Spark 4.1 keeps filters that a source takes over for later queries on the same
        # DataFrame, which then miss rows. So conditions come as an option instead.
        self.where = {name: ([v for v in values if not v.endswith("*")],
                             tuple(v[:-1] for v in values if v.endswith("*")))
                      for name, values in json.loads(options.get("where", "{}")).items()}

    def wanted(self, record: dict) -> bool:
        return all(record[name] is not None and (record[name] in values or record[name].startswith(starts))
                   for name, (values, starts) in self.where.items())

    def partitions(self):
        """Files in the order of their names, small ones together."""
        fs, root = filesystem(self.path)
        listed = fs.get_file_info(root)
        found = [listed] if listed.is_file else fs.get_file_info(pafs.FileSelector(root, recursive=True))
        tasks, room = [[]], self.task_bytes
        for file in sorted(found, key=lambda f: f.path):
            if file.is_file and file.base_name[0] not in "._" and file.base_name.endswith((".warc", ".warc.gz")):
                if room <= 0:
                    tasks.append([])
                    room = self.task_bytes
                tasks[-1].append(file.path)
                room -= file.size
        return [InputPartition(files) for files in tasks]

    def read(self, partition):
        fs, _ = filesystem(self.path)
        kinds = pa.schema([(c, {"payload": pa.binary(), "payload_bytes": pa.int64()}.get(c, pa.string()))
                           for c in self.columns])
        for path in partition.value:
            rows, held = [], 0
            with fs.open_input_file(path) as stream:
                for record in _read_records(stream, self.wanted, self.columns):
                    rows.append(record)
                    held += len(record.get("payload") or b"")
                    if held > BATCH_BYTES or len(rows) == BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, kinds)


def _record_bytes(row: dict, date: str) -> bytes:
    """One record as a gzip member of its own that tells its length."""
    payload, revisit = row.get("payload") or b"", row["record_type"] == "revisit"
    length = row.get("payload_bytes") if revisit else len(payload)
    block = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length or 0}\r\n\r\n"
             .encode() + (b"" if revisit else payload))
    headers = {"WARC-Type": row["record_type"], "WARC-Record-ID": f"<{row['record_id']}>",
               "WARC-Date": row.get("date") or date, "WARC-Target-URI": row.get("target_uri"),
               "WARC-Payload-Digest": row.get("payload_digest"), "WARC-Profile": IDENTICAL if revisit else None,
               "WARC-Refers-To": row.get("refers_to") and f"<{row['refers_to']}>",
               "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    # A line break within a value would start another header.
    lines = [f"{name}: {' '.join(str(value).splitlines())}" for name, value in headers.items() if value is not None]
    record = "\r\n".join(["WARC/1.0", *lines]).encode() + END_OF_HEADERS + block + END_OF_HEADERS
    squeeze = zlib.compressobj(6, zlib.DEFLATED, -15)
    packed = squeeze.compress(record) + squeeze.flush()
    extra = struct.pack("<2sHII", b"sl", 8, 24 + len(packed) + 8, len(record) & 0xFFFFFFFF)
    return (GZIP + struct.pack("<BBIBBH", 8, 4, 0, 0, 255, len(extra)) + extra + packed
            + struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF))


class _Written(WriterCommitMessage):
    def __init__(self, attempt: str | None):
        self.attempt = attempt


class _Writer(DataSourceArrowWriter):
    """Tasks write files under hidden names; the end of the job shows them."""

    def __init__(self, options):
        self.path = options["path"]
        self.date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(self, iterator):
        fs, root = filesystem(self.path)
        fs.create_dir(root, recursive=True)
        attempt, stream = f"{root}/.{uuid.uuid4().hex}.warc.gz", None
        try:
            for batch in iterator:
                for row in batch.to_pylist():
                    stream = stream or fs.open_output_stream(attempt, compression=None)
                    stream.write(_record_bytes(row, self.date))
            if stream:
                stream.close()
            return _Written(attempt if stream else None)
        except BaseException:
            if stream:
                stream.close()
                fs.delete_file(attempt)
            raise

    def _attempts(self, messages):
        return [m.attempt for m in messages if m and m.attempt]

    def commit(self, messages):
        fs, _ = filesystem(self.path)
        for attempt in self._attempts(messages):
            folder, name = attempt.rsplit("/", 1)
            fs.move(attempt, f"{folder}/{name[1:]}")

    def abort(self, messages):
        fs, _ = filesystem(self.path)
        for attempt in self._attempts(messages):
            fs.delete_file(attempt)


class WarcDataSource(DataSource):
    @classmethod
    def name(cls):
        return "warc"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return _Reader(schema, self.options)

    def writer(self, schema, overwrite):
        if overwrite:
            raise ValueError("archives are only added to a folder; write to a new one instead")
        return _Writer(self.options)


def read_warc(spark: SparkSession, path: str, columns: list[str] | None = None,
              where: dict[str, list[str]] | None = None) -> DataFrame:
    """Records of the ``.warc`` and ``.warc.gz`` files below ``path``, or of one such file.

    Columns, of which ``columns`` chooses some: ``record_id``, ``record_type``,
    ``target_uri``, ``date``, ``refers_to`` and ``payload_digest`` as the
    headers give them (null if they don't), ``payload_bytes`` and ``payload``.
    The payload of an HTTP record is its body as stored, that of other records
    the whole block. A revisit has no payload; its ``payload_bytes`` are those
    of the payload it stands for.

    ``where`` names the wanted values of header columns; a value ending in
    ``*`` stands for all that start like it. ``{"record_type": ["response"],
    "target_uri": ["https://a.org/*"]}`` reads the responses of one site. A
    record without such a header is not wanted. Payloads are only read if
    ``payload`` is asked for and the headers fit.

    A folder without archives gives no rows. A damaged record fails the job.
    """
    if unknown := set(where or {}) - set(HEADERS):
        raise ValueError(f"no headers: {sorted(unknown)}")
    spark.dataSource.register(WarcDataSource)
    kinds = dict(part.split() for part in SCHEMA.split(", "))
    chosen = ", ".join(f"{name} {kinds[name]}" for name in columns or kinds)
    return spark.read.format("warc").schema(chosen).option("where", json.dumps(where or {})).load(path)


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as compressed archives, one file per task, into the folder ``path``.

    ``records`` has the columns of :func:`read_warc`; ``record_id`` and
    ``record_type`` are needed, others may lack or be null. A null payload is
    empty, a null date the time of writing. Other columns are ignored.
    """
    kinds = dict(part.split() for part in SCHEMA.split(", "))
    records.sparkSession.dataSource.register(WarcDataSource)
    (records.select(*[F.col(name).cast(kind) for name, kind in kinds.items() if name in records.columns])
     .write.format("warc").mode("append").save(path))


def mark_revisits(records: DataFrame, order_by: str, least_bytes: int = 100, salts: int = 32) -> DataFrame:
    """Let records with a repeated payload refer to the first one instead of storing it again.

    ``records`` has ``record_id``, ``payload`` and the column ``order_by``,
    which tells the first of equal payloads. Adds ``record_type`` ('response'
    or 'revisit'), ``refers_to``, ``payload_digest`` and ``payload_bytes``, and
    replaces columns of these names. Payloads under ``least_bytes`` are always
    stored. A null payload is empty.

    Only repeated payloads are looked up, spread over ``salts`` tasks each, so
    one that fills a large part of the crawl does not end up in a single task.
    """
    payload = F.coalesce("payload", F.lit(b""))
    stated = records.drop("record_type", "refers_to").withColumns({
        "payload": payload, "payload_bytes": F.length(payload).cast("long"), "payload_digest": F.sha2(payload, 256)})
    firsts = stated.filter(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(
        F.min(F.struct(order_by, "record_id")).alias("_first"), F.count("*").alias("_copies"))
    firsts = firsts.filter("_copies > 1").select(
        "payload_digest", F.col("_first.record_id").alias("_first"),
        F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("_salt"))
    marked = stated.withColumn("_salt", F.pmod(F.xxhash64("record_id"), F.lit(salts)).cast("int")).join(
        firsts, ["payload_digest", "_salt"], "left")
    revisit = F.col("_first").isNotNull() & (F.col("_first") != F.col("record_id"))
    return marked.withColumns({
        "record_type": F.when(revisit, "revisit").otherwise("response"),
        "refers_to": F.when(revisit, F.col("_first")), "payload": F.when(~revisit, F.col("payload")),
        "payload_digest": F.concat(F.lit("sha256:"), "payload_digest")}).drop("_first", "_salt")
