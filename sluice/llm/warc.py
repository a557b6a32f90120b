"""WARC archives: export of pages, a normaliser for whole-file gzip, and a reader.

The export streams each task's pages into gzip files of one member, which
takes one pass and compresses best but can only be read from the start.  The
normaliser inflates such a file once, record by record in bounded memory,
and writes every record as a gzip member of its own, with an index of their
offsets beside the archive.  The reader then opens any record by itself.

File names carry the task attempt, and only files of attempts that Spark
accepted are passed on, so retried and speculative tasks do no harm.
"""

from __future__ import annotations

import hashlib
import json
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.storage import new_folder, stored

GZIP = 31  # zlib's window bits for gzip with the largest window
CHUNK = 1 << 20

#: Uncompressed bytes after which the export begins another archive.
ARCHIVE_BYTES = 64 << 20

#: Payloads from this size on are stored once and then referred to.
LEAST_REVISIT = 100

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def with_revisits(pages: DataFrame, least: int = LEAST_REVISIT) -> DataFrame:
    """``page_id, url, html, digest, refers_to`` of ``page_id, url, html``; null html counts as empty.

    Of equal payloads of at least ``least`` bytes the smallest page id has
    no ``refers_to``; the others name it.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("html"), F.sha2(payload, 256).alias("digest"))
    repeated = (
        pages.where(F.octet_length("html") >= least)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    both = pages.join(stored(repeated, "repeated-payloads"), "digest", "left")
    refers_to = F.when(F.col("page_id") != F.col("first_id"), F.col("first_id"))
    return both.select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))


def record(page_id: int, url: str | None, html: str, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP header of its payload but not the payload."""
    payload = html.encode("utf-8", "replace")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _spread(archives: DataFrame) -> DataFrame:
    """One archive a task; their rows are tiny, but the files aren't."""
    return archives.repartition(max(1, archives.count()))


def _open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    return system, path


def export_pages(
    pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES, date: str = "1970-01-01T00:00:00Z"
) -> DataFrame:
    """Write the rows of :func:`with_revisits` as archives of one gzip member; returns their paths as ``archive``.

    ``folder`` is a URI or path that all executors can write to.  Pages have
    no time of capture of their own, so all records carry ``date``.
    """

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _open_folder(folder)
        name, names, out, packer, size = f"{path}/pages-{TaskContext.get().taskAttemptId()}", [], None, None, 0
        for frame in frames:
            for page_id, url, html, digest, refers_to in zip(*(frame[c] for c in frame)):
                if out is None:
                    names.append(f"{name}-{len(names)}.warc.gz")
                    out, packer, size = system.open_output_stream(names[-1], compression=None), zlib.compressobj(6, zlib.DEFLATED, GZIP), 0
                data = record(page_id, url, html, digest, None if pd.isna(refers_to) else int(refers_to), date)
                out.write(packer.compress(data))
                size += len(data)
                if size >= archive_bytes:
                    out.write(packer.flush())
                    out.close()
                    out = None
        if out is not None:
            out.write(packer.flush())
            out.close()
        yield pd.DataFrame({"archive": names}, dtype="object")

    return stored(pages.select("page_id", "url", "html", "digest", "refers_to").mapInPandas(write, "archive string"), "exported-archives")


class Inflated:
    """Bytes of a gzip stream of one or more members, read forwards."""

    def __init__(self, file):
        self.file, self.data = file, b""
        self.unpacker = zlib.decompressobj(GZIP)

    def _more(self) -> bool:
        """Inflate up to one chunk more; False at the end."""
        while True:
            packed = self.unpacker.unconsumed_tail or self.unpacker.unused_data or self.file.read(CHUNK)
            if not packed:
                return False
            if self.unpacker.eof:
                self.unpacker = zlib.decompressobj(GZIP)
            if data := self.unpacker.decompress(packed, CHUNK):
                self.data += data
                return True

    def until(self, end: bytes) -> bytes:
        """Up to and with ``end``; what is left if it doesn't come."""
        while (at := self.data.find(end)) < 0 and self._more():
            pass
        at = at + len(end) if at >= 0 else len(self.data)
        taken, self.data = self.data[:at], self.data[at:]
        return taken

    def take(self, size: int) -> Iterator[bytes]:
        """The next ``size`` bytes in chunks."""
        while size:
            if not self.data and not self._more():
                raise ValueError(f"the archive ends {size} bytes before the end of a record")
            taken, self.data = self.data[:size], self.data[size:]
            size -= len(taken)
            yield taken


def headers(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name, without the first line."""
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:] if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives (``archive``) so that every record is a gzip member of its own.

    Returns ``archive, index`` paths.  An index has a JSON line for each
    record: its offset and length in the archive, record id and type.  An
    archive that ends within a record raises an error.
    """

    def rewrite(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _open_folder(folder)
        for frame in frames:
            made = []
            for source in frame["archive"]:
                stem = f"{path}/{source.rpartition('/')[2].removesuffix('.gz').removesuffix('.warc')}-{TaskContext.get().taskAttemptId()}"
                made.append((f"{stem}.warc.gz", f"{stem}.index.jsonl"))
                with system.open_input_stream(source, compression=None) as packed, system.open_output_stream(made[-1][0], compression=None) as out, system.open_output_stream(made[-1][1]) as index:
                    stream, offset = Inflated(packed), 0
                    while (head := stream.until(b"\r\n\r\n")).strip():
                        fields = headers(head.lstrip())
                        packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
                        length = out.write(packer.compress(head.lstrip()))
                        for data in stream.take(int(fields["content-length"]) + 4):
                            length += out.write(packer.compress(data))
                        length += out.write(packer.flush())
                        entry = {"offset": offset, "length": length, "id": fields["warc-record-id"], "type": fields["warc-type"]}
                        index.write(json.dumps(entry).encode() + b"\n")
                        offset += length
            yield pd.DataFrame(made, columns=["archive", "index"], dtype="object")

    return stored(_spread(archives).mapInPandas(rewrite, "archive string, index string"), "normalised-archives")


def read_archives(archives: DataFrame, folder: str, batch: int = 500) -> DataFrame:
    """Every record of normalised archives (``archive, index``), each read through its index entry.

    Returns ``record_id, record_type, refers_to, payload_bytes,
    payload_digest, payload``.  A revisit has a null payload; its size and
    digest are those of the payload it stands for.
    """
    columns = ["record_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = fs.FileSystem.from_uri(folder)
        for frame in frames:
            for archive, index in zip(frame["archive"], frame["index"]):
                rows = []
                with system.open_input_file(archive) as file, system.open_input_stream(index) as lines:
                    for line in lines.read().splitlines():
                        entry = json.loads(line)
                        file.seek(entry["offset"])
                        head, _, block = zlib.decompress(file.read(entry["length"]), GZIP).partition(b"\r\n\r\n")
                        fields = headers(head)
                        http, _, payload = block[: int(fields["content-length"])].partition(b"\r\n\r\n")
                        if entry["type"] == "revisit":
                            size, digest, payload = int(headers(http)["content-length"]), fields["warc-payload-digest"].rpartition(":")[2], None
                        else:
                            size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                        rows.append((entry["id"], entry["type"], fields.get("warc-refers-to"), size, digest, payload))
                        if len(rows) == batch:
                            yield pd.DataFrame(rows, columns=columns)
                            rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=columns)

    schema = "record_id string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary"
    return _spread(archives).mapInPandas(read, schema)


def page_number(record_id: Column) -> Column:
    return F.regexp_extract(record_id, r"<urn:page:(-?\d+)>", 1).cast("long")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, make the archives seekable, and report every record as read back."""
    folder = new_folder(spark, "warc")
    exported = export_pages(with_revisits(spark.read.parquet(f"{sf_dir}/pages.parquet")), f"{folder}/exported")
    archives = normalise_archives(exported, f"{folder}/archives")
    return read_archives(archives, f"{folder}/archives").select(
        page_number(F.col("record_id")).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        page_number(F.col("refers_to")).alias("refers_to"),
    )
