"""Read and write web archives stored as seekable Zstandard bundles of WARC records.

An archive is a folder with ``bundles/*.warc.zst`` and a Parquet ``index`` that maps each record id to
a bundle, a frame and an offset in that frame. Spark commits the index, and only the bundles it references
are part of the archive, so orphaned files from failed or retried tasks are never read.

Tasks access the folder through ``pyarrow.fs``: HDFS, S3, GCS, Azure or a shared mount.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shoptrail.llm.corpus import to_utf8_bytes
from shoptrail.llm.seekable import SeekableReader, SeekableWriter
from shoptrail.llm.warc_records import RECORD_SCHEMA, format_record, parse_record
from shoptrail.llm.working_tables import with_join_hint, materialize
from shoptrail.sources import filesystem

INDEX_SCHEMA = (
    "record_id string, page_id long, bundle string, frame int, offset long, length long"
)
FRAMES_PER_TASK = 256

_ROW_BATCH_SIZE = 256


def write_archive(
    pages: DataFrame,
    folder: str,
    date: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 0,
    frame_bytes: int = 256 << 10,
    bundle_bytes: int = 1 << 30,
) -> None:
    """Write one record per row of ``pages`` (``page_id, url, html``) to a new archive.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as
    a response and the others as revisits. Null ids sort last, and rows tied for the smallest id are all
    responses. Duplicate rows produce duplicate records with the same id. A null html becomes an empty payload,
    a null url becomes ``about:blank``, and a record larger than ``frame_bytes`` gets its own frame. Other
    columns are ignored. Empty input produces an empty archive. Fails if the folder already contains an archive.
    """
    page = F.struct(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
    )
    hashed_pages = pages.select(
        page.alias("page"), to_utf8_bytes("html").alias("payload")
    ).withColumn("hash", F.unhex(F.sha2("payload", 256)))
    originals = (
        hashed_pages.where(F.length("payload") >= min_revisit_bytes)
        .select(
            "hash", F.struct(F.col("page.page_id").isNull(), "page").alias("ranked")
        )
        .groupBy("hash")
        .agg(F.min("ranked")["page"].alias("original"), F.count("*").alias("pages"))
        .where(F.col("pages") > 1)
    )
    is_original = F.col("page.page_id").eqNullSafe(F.col("original.page_id"))
    records = hashed_pages.join(
        with_join_hint(materialize(originals, "originals")), "hash", "left"
    ).select(
        "page", "payload", F.when(~is_original, F.col("original")).alias("original")
    )
    write_fn = partial(
        _write_bundles,
        _resolve_bundle_uri(pages.sparkSession, folder),
        date,
        frame_bytes,
        bundle_bytes,
    )
    _map_records(records, write_fn, INDEX_SCHEMA).write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive's index of record locations as rows of ``INDEX_SCHEMA``."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records in an archive as rows of ``RECORD_SCHEMA``. Large bundles are split across tasks.

    Revisit records have the size and digest of the full payload, but a null ``payload``. Corrupt data fails the job.
    """
    first_frame = F.col("frame") - F.col("frame") % FRAMES_PER_TASK
    splits = materialize(
        read_index(spark, folder)
        .select("bundle", first_frame.alias("frame"))
        .distinct(),
        "splits",
    )
    partitioned_splits = splits.repartitionByRange(
        max(splits.count(), 1), "bundle", "frame"
    )
    return _map_records(
        partitioned_splits,
        partial(_read_splits, _resolve_bundle_uri(spark, folder)),
        RECORD_SCHEMA,
    )


def fetch_records(record_ids: DataFrame, folder: str) -> DataFrame:
    """Fetch the records whose ``record_id`` is in ``record_ids``, reading only the frames that contain them."""
    spark = record_ids.sparkSession
    locations = (
        read_index(spark, folder)
        .join(record_ids.select("record_id"), "record_id", "left_semi")
        .repartition(
            int(spark.conf.get("spark.sql.shuffle.partitions")), "bundle", "frame"
        )
        .sortWithinPartitions("bundle", "frame")
    )
    return _map_records(
        locations,
        partial(_read_records_at_offsets, _resolve_bundle_uri(spark, folder)),
        RECORD_SCHEMA,
    )


def _resolve_bundle_uri(spark: SparkSession, folder: str) -> str:
    """Return a pyarrow-compatible URI for the bundles. Paths without a scheme use the session's default file system."""
    file_system, path = filesystem.resolve_hadoop_path(spark, f"{folder}/bundles")
    return quote(file_system.makeQualified(path).toString(), safe="/:@").replace(
        "s3a://", "s3://", 1
    )


def _map_records(rows: DataFrame, partition_fn: partial, schema: str) -> DataFrame:
    """Stream each partition as dicts through ``partition_fn``, which yields lists of result rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(i, _ROW_BATCH_SIZE)
            for batch in batches
            for i in range(0, len(batch), _ROW_BATCH_SIZE)
        )
        for results in partition_fn(
            row for chunk in chunks for row in chunk.to_pylist()
        ):
            yield pa.RecordBatch.from_pylist(results, arrow_schema)

    return rows.mapInArrow(process_partition, schema)


def _write_bundles(
    uri: str, date: str, frame_bytes: int, bundle_bytes: int, rows: Iterator[dict]
) -> Iterator[list]:
    file_system, folder = fs.FileSystem.from_uri(uri)
    row, index_rows = next(rows, None), []
    while row:
        bundle = f"{uuid.uuid4().hex}.warc.zst"
        file_system.create_dir(folder)
        with file_system.open_output_stream(
            f"{folder}/{bundle}", compression=None
        ) as file:
            writer = SeekableWriter(file, frame_bytes)
            while row and file.tell() < bundle_bytes:
                record_id, record = format_record(
                    row["page"], row["payload"], row["original"], date
                )
                frame_index, offset = writer.add(record)
                location = {
                    "bundle": bundle,
                    "frame": frame_index,
                    "offset": offset,
                    "length": len(record),
                }
                index_rows.append(
                    {
                        "record_id": record_id,
                        "page_id": row["page"]["page_id"],
                        **location,
                    }
                )
                if len(index_rows) == _ROW_BATCH_SIZE:
                    yield index_rows
                    index_rows = []
                row = next(rows, None)
            writer.finish()
    yield index_rows


def _read_splits(uri: str, splits: Iterator[dict]) -> Iterator[list]:
    file_system, folder = fs.FileSystem.from_uri(uri)
    for split in splits:
        with file_system.open_input_file(f"{folder}/{split['bundle']}") as file:
            reader = SeekableReader(file)
            for frame_index in range(
                split["frame"], min(split["frame"] + FRAMES_PER_TASK, len(reader))
            ):
                content, offset, records = reader.frame(frame_index), 0, []
                while offset < len(content):
                    record, offset = parse_record(content, offset)
                    records.append(record)
                yield records


def _read_records_at_offsets(uri: str, places: Iterator[dict]) -> Iterator[list]:
    file_system, folder = fs.FileSystem.from_uri(uri)
    for bundle, bundle_locations in groupby(places, itemgetter("bundle")):
        with file_system.open_input_file(f"{folder}/{bundle}") as file:
            reader = SeekableReader(file)
            for frame_index, frame_locations in groupby(
                bundle_locations, itemgetter("frame")
            ):
                content = reader.frame(frame_index)
                yield [
                    parse_record(content, location["offset"])[0]
                    for location in frame_locations
                ]
