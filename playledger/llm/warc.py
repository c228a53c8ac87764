"""Write pages as WARC archives, make archives splittable, and read them.

An archive stored as a single gzip stream can only be read sequentially, by one task. Normalisation decompresses each
file once, rewrites every record as a separate gzip member, and writes a sidecar index of member offsets. This allows
random access to any record and parallel reads of large archives.
"""

import gzip
import io
import json
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    floor,
    length,
    make_valid_utf8,
    sha1,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from playledger.llm.arrays import MAX_SLICE_BYTES, split_batches
from playledger.llm.frames import Batches, releasing_shuffles, utf8_bytes
from playledger.llm.task_files import (
    create_file,
    resolve_committed_folder,
    resolve_output_folder,
    open_file,
)
from playledger.llm.warc_records import (
    MalformedRecord,
    build_page_record,
    parse_fields,
    parse_record,
    read_block,
    read_header,
)
from playledger.operators.ordering import assign_row_numbers
from playledger.operators.skew import join_dimension
from playledger.schemas import struct_of
from playledger.sources import files
from playledger.workspace import materialize, get_task_count

MIN_REVISIT_BYTES = 1_000
ARCHIVE_BYTES = 2**30
GZIP_LEVEL = 3
INDEX_SUFFIX = ".idx"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_SPLIT_BYTES = 2**22
_READ_AHEAD_BYTES = 2**18
_INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"
_RECORDS_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
    "record_id string, url string, payload binary, archive string, offset long, length long"
)
_REPORT_SCHEMA = "source string, archive string, records long, error string"


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    return chain.from_iterable(batch.to_pylist() for batch in batches)


def _with_revisit_references(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``refers_to``, the id of each duplicate's original page. Payloads match on size and two independent hashes."""
    hashed = pages.withColumns({"digest": sha1("text"), "size": length("text")})
    keyed = hashed.withColumn(
        "content", concat_ws("/", "digest", "size", xxhash64("text"))
    )
    candidates = keyed.where(col("size") >= min_bytes)
    originals = candidates.groupBy("content").agg(
        F.max("page_id").alias("original"), count("*").alias("pages")
    )
    joined = join_dimension(
        keyed, originals.where("pages > 1").drop("pages"), "content", "left"
    )
    refers_to = when(~col("page_id").eqNullSafe(col("original")), col("original"))
    return joined.select(
        "page_id", "url", "text", "digest", "size", refers_to.alias("refers_to")
    )


def _write_streams(
    batches: Batches, folder: str, date: str, archive_bytes: int, level: int
) -> Batches:
    pages = _iter_rows(split_batches(batches))
    for file_number, first_page in enumerate(pages):
        name = f"pages-{TaskContext.get().partitionId():06d}-{file_number:04d}.warc.gz"
        compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
        bytes_written = 0
        with create_file(f"{folder}/{name}") as archive:
            for page in chain([first_page], pages):
                record = build_page_record(payload=page.pop("text"), **page, date=date)
                archive.write(compressor.compress(record))
                if (bytes_written := bytes_written + len(record)) >= archive_bytes:
                    break
            archive.write(compressor.flush())
        yield pa.record_batch({"archive": [name]})


def write_archives(
    pages: DataFrame,
    folder: str,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    level: int = GZIP_LEVEL,
) -> None:
    """Write one record per page to a new ``folder``. Each file is one gzip stream, about ``archive_bytes`` uncompressed.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest integer ``key``
    becomes the response record and the others become revisit records. All rows tied for that key are responses, and
    null keys sort lowest. Null HTML becomes an empty payload, a missing URL becomes ``about:blank``, and spaces and
    control characters in URLs are percent-encoded. Empty input produces a folder with no archives.
    """
    spark = pages.sparkSession
    folder = resolve_output_folder(spark, folder)
    date = f"{(fetched_at or datetime.now()).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    prepared = pages.select(
        col(key).cast("long"), make_valid_utf8(url), utf8_bytes(html)
    ).toDF("page_id", "url", "text")
    # Sort so that a retried task writes identical files.
    records = _with_revisit_references(
        prepared, min_revisit_bytes
    ).sortWithinPartitions("page_id", "digest", "url")
    write = partial(
        _write_streams,
        folder=folder,
        date=date,
        archive_bytes=archive_bytes,
        level=level,
    )
    with releasing_shuffles(spark):
        records.mapInArrow(write, "archive string").count()
    files.mark_complete(spark, folder)


def _normalise_file(source: str, folder: str, name: str, level: int) -> dict:
    """Rewrite each record of an archive as a separate gzip member, holding one chunk in memory at a time."""
    n_records, error = 0, None
    with (
        open_file(source) as source_file,
        create_file(f"{folder}/{name}{INDEX_SUFFIX}") as index,
        create_file(f"{folder}/{name}") as archive,
    ):
        stream = gzip.GzipFile(fileobj=source_file)
        try:
            while header := read_header(stream):
                fields, offset = parse_fields(header), archive.tell()
                compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
                for chunk in chain([header], read_block(stream, fields)):
                    archive.write(compressor.compress(chunk))
                archive.write(compressor.flush())
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": archive.tell() - offset,
                    "record_type": fields.get("warc-type"),
                    "record_id": fields.get("warc-record-id"),
                    "url": fields.get("warc-target-uri"),
                }
                index.write(f"{json.dumps(entry)}\n".encode())
                n_records += 1
        except (MalformedRecord, gzip.BadGzipFile, EOFError, zlib.error) as exc:
            error = str(exc)
    return {"source": source, "archive": name, "records": n_records, "error": error}


def normalise_archives(
    spark: SparkSession,
    source: str,
    folder: str,
    pattern: str = "*.warc.gz",
    level: int = GZIP_LEVEL,
) -> DataFrame:
    """Rewrite the archives under ``source`` to a new ``folder``, with one gzip member per record and one index per file.

    Indexes are JSON Lines. Returns one row per ``source`` file with its new ``archive``, its number of ``records``, and
    an ``error`` if it is corrupt. Records before the corruption are still indexed, and other files are unaffected. Input
    may have any number of gzip members with arbitrary boundaries. Records of any size are copied unchanged.
    """
    folder, schema = resolve_output_folder(spark, folder), to_arrow_schema(
        struct_of(_REPORT_SCHEMA)
    )
    listing = (
        spark.read.options(pathGlobFilter=pattern, recursiveFileLookup=True)
        .format("binaryFile")
        .load(source)
    )
    sources, n_sources = assign_row_numbers(listing.select("path"), ["path"], "number")

    def normalise_partition(batches: Batches) -> Batches:
        for file in _iter_rows(batches):
            report = _normalise_file(
                file["path"], folder, f"records-{file['number']:08d}.warc.gz", level
            )
            yield pa.RecordBatch.from_pylist([report], schema)

    partitioned_sources = sources.repartitionById(
        max(1, n_sources), col("number").cast("int")
    )
    report = materialize(
        partitioned_sources.mapInArrow(normalise_partition, _REPORT_SCHEMA)
    )
    files.mark_complete(spark, folder)
    return report


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each normalised record's ``archive``, ``offset``, ``length``, ``record_type``, ``record_id`` and ``url``."""
    return (
        spark.read.schema(_INDEX_SCHEMA)
        .option("pathGlobFilter", f"*{INDEX_SUFFIX}")
        .json(resolve_committed_folder(spark, folder))
    )


def _fetch_records(batches: Batches, folder: str, schema: pa.Schema) -> Batches:
    records, buffered_bytes = [], 0
    for name, entries in groupby(_iter_rows(batches), itemgetter("archive")):
        with open_file(f"{folder}/{name}") as file:
            archive = io.BufferedReader(file, _READ_AHEAD_BYTES)
            for entry in entries:
                archive.seek(entry["offset"])
                record = zlib.decompress(archive.read(entry["length"]), _GZIP_WBITS)
                records.append(parse_record(record) | entry)
                if (buffered_bytes := buffered_bytes + len(record)) >= MAX_SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def read_records(
    spark: SparkSession, folder: str, entries: DataFrame | None = None
) -> DataFrame:
    """Read the records in a normalised folder, optionally limited to the given index ``entries``.

    Each row has ``record_type``, ``record_id``, ``url``, the ``payload`` (excluding any HTTP header), ``payload_bytes``,
    a hex SHA-1 ``payload_digest``, and the record's location. Records from :func:`write_archives` also have ``page_id``
    and, for revisits, ``refers_to``. A revisit has a null payload but keeps the original's size and digest.
    """
    entries = read_index(spark, folder) if entries is None else entries
    split_id = floor(col("offset") / _SPLIT_BYTES)
    fetch = partial(
        _fetch_records,
        folder=resolve_committed_folder(spark, folder),
        schema=to_arrow_schema(struct_of(_RECORDS_SCHEMA)),
    )
    return (
        entries.select("archive", "offset", "length")
        .repartition(get_task_count(spark), "archive", split_id)
        .sortWithinPartitions("archive", "offset")
        .mapInArrow(fetch, _RECORDS_SCHEMA)
    )
