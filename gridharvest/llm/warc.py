"""Indexed WARC archives: select records from the index, then fetch them with coalesced range reads.

Executors access the archives through PyArrow, so the folder may be on a mounted file system, HDFS, S3 or GCS.
"""

from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2
from pyspark.sql.pandas.types import from_arrow_schema

from gridharvest.functions.expressions import aliased_columns, over
from gridharvest.llm import warc_records
from gridharvest.llm.tasks import (
    Batches,
    map_batches,
    checkpoint_and_cleanup,
    repartition_fixed,
)
from gridharvest.llm.warc_records import RESPONSE, REVISIT
from gridharvest.operators.scaling import attach
from gridharvest.sources.files import make_folder

# Payloads of at least this size are deduplicated. For smaller ones, a revisit record would save no space.
MIN_REVISIT_BYTES = 100
TARGET_FILE_BYTES = 1 << 30
# A range read spans gaps of up to `GAP_BYTES` between records and covers up to about `RANGE_BYTES` of a file.
GAP_BYTES, RANGE_BYTES = 64 << 10, 2 << 20

_INDEX_BATCH_SIZE = 10_000
_TEXT, _LONG = pa.string(), pa.int64()
_COMMON_FIELDS = {
    "page_id": _LONG,
    "url": _TEXT,
    "record_type": _TEXT,
    "payload_digest": _TEXT,
}
_INDEX_SCHEMA = pa.schema(
    {
        **_COMMON_FIELDS,
        "refers_to": _LONG,
        "file": _TEXT,
        "offset": _LONG,
        "length": _LONG,
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        **_COMMON_FIELDS,
        "record_id": _TEXT,
        "refers_to_record": _TEXT,
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    date: datetime | None = None,
    file_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Write one record per page (`page_id`, `url`, `html`) to a folder with no existing index, and return the index.

    Among pages sharing a payload of at least `MIN_REVISIT_BYTES`, the lowest id becomes a response and the rest become
    revisits. Null html is an empty payload, and a null or empty URL is recorded as `about:blank`. Rows with a null
    `page_id` are dropped, and duplicate ids are deduplicated deterministically. Other columns are ignored.
    An empty input produces an empty index. Pages are never split, and each needs a few times its size in memory.

    Each task attempt writes its own files, and only files from committed attempts are indexed. Executor loss can
    therefore leave orphaned files, but never incorrect or duplicate records.
    """
    spark = pages.sparkSession
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    uri = make_folder(spark, f"{folder}/archives").replace("s3a://", "s3://", 1)

    def write_partition(batches: Batches) -> Batches:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        rows = (
            next(duplicates) for _, duplicates in groupby(rows, itemgetter("page_id"))
        )
        for first_row in rows:
            file = f"{uri}/{uuid4().hex}.warc.gz"
            file_system, path = FileSystem.from_uri(file)
            with file_system.open_output_stream(
                path, compression=None, buffer_size=1 << 20
            ) as stream:
                entries, offset = [], 0
                for row in chain([first_row], rows):
                    page_id, url, digest, refers_to = itemgetter(
                        "page_id", "url", "payload_digest", "refers_to"
                    )(row)
                    length = stream.write(
                        warc_records.serialize_record(
                            page_id,
                            url,
                            digest,
                            row.pop("payload"),
                            refers_to,
                            timestamp,
                        )
                    )
                    entries.append(
                        {**row, "file": file, "offset": offset, "length": length}
                    )
                    if (offset := offset + length) >= file_bytes:
                        break
                    if len(entries) == _INDEX_BATCH_SIZE:
                        yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)
                        entries = []
            yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)

    index = map_batches(
        _assign_record_types(pages), write_partition, from_arrow_schema(_INDEX_SCHEMA)
    )
    index.write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def index_archives(spark: SparkSession, archives_path: str, folder: str) -> DataFrame:
    """Index the `.warc.gz` files under `archives_path`, from any WARC writer, into a folder with no existing index.

    Each record must be a separate gzip member, as is conventional. Each task streams one file at a time.
    `refers_to` is null, as is any field missing from a record's header.
    """

    def iter_index_entries(file: str) -> Iterator[dict]:
        (file_system, path), offset = FileSystem.from_uri(file), 0
        with file_system.open_input_stream(
            path, compression=None, buffer_size=1 << 20
        ) as stream:
            for member in warc_records.iter_gzip_members(
                iter(partial(stream.read, 1 << 14), b"")
            ):
                yield {
                    **_parse_record_metadata(member),
                    "payload": None,
                    "file": file,
                    "offset": offset,
                    "length": len(member),
                }
                offset += len(member)

    def scan_files(batches: Batches) -> Batches:
        files = chain.from_iterable(batch["file"].to_pylist() for batch in batches)
        for entries in batched(
            chain.from_iterable(map(iter_index_entries, files)), _INDEX_BATCH_SIZE
        ):
            yield pa.RecordBatch.from_pylist(entries, _INDEX_SCHEMA)

    listing_df = spark.read.load(
        archives_path,
        "binaryFile",
        pathGlobFilter="*.warc.gz",
        recursiveFileLookup=True,
    )
    files = listing_df.selectExpr(
        "regexp_replace(_metadata.file_path, '^s3a:', 's3:') AS file"
    )
    map_batches(files, scan_files, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{folder}/index"
    )
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index: `page_id`, `url`, `record_type`, `payload_digest`, `refers_to`, `file`, `offset` and `length`."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def include_referenced_responses(selection: DataFrame, index: DataFrame) -> DataFrame:
    """Return the selected index rows plus the responses that hold the payloads of any selected revisits."""
    page_ids = selection.selectExpr(
        "explode(array(page_id, refers_to)) AS page_id"
    ).distinct()
    return index.join(page_ids, "page_id", "semi")


def plan_range_reads(
    selection: DataFrame, gap_bytes: int = GAP_BYTES, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Coalesce index rows into byte ranges with `file`, `start`, `stop` and their `records`, sorted by offset."""
    locations = selection.selectExpr(
        "file", f"offset div {range_bytes} AS stretch", "offset", "length"
    ).dropna()
    window = over("file", "stretch", order="offset")
    return (
        repartition_fixed(locations, "file", "stretch")
        .distinct()
        .selectExpr(
            "*",
            f"if(offset - lag(offset + length) {window} <= {gap_bytes}, NULL, offset) AS opening",
        )
        .selectExpr("*", f"max(opening) {window} AS start")
        .groupBy("file", "stretch", "start")
        .agg(
            *aliased_columns(
                stop="max(offset + length)",
                records="sort_array(collect_list(struct(offset, length)))",
            )
        )
        .drop("stretch")
    )


def read_records(
    selection: DataFrame, gap_bytes: int = GAP_BYTES, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Fetch each record referenced by the selected index rows once, using one read per byte range.

    All columns come from the archives: `page_id`, `url` (percent-encoded), `record_type`, `payload_digest`,
    `record_id`, `refers_to_record` and `payload`, which is null for a revisit.
    """

    def read_ranges(batches: Batches) -> Batches:
        ranges = chain.from_iterable(batch.to_pylist() for batch in batches)
        for file, file_ranges in groupby(ranges, itemgetter("file")):
            file_system, path = FileSystem.from_uri(file)
            with file_system.open_input_file(path) as source:
                for start, stop, records in map(
                    itemgetter("start", "stop", "records"), file_ranges
                ):
                    content = memoryview(source.read_at(stop - start, start))
                    members = (
                        content[record["offset"] - start :][: record["length"]]
                        for record in records
                    )
                    yield pa.RecordBatch.from_pylist(
                        [_parse_record_metadata(member) for member in members],
                        _RECORD_SCHEMA,
                    )

    ranges = plan_range_reads(selection, gap_bytes, range_bytes).sortWithinPartitions(
        "file", "start"
    )
    return map_batches(ranges, read_ranges, from_arrow_schema(_RECORD_SCHEMA))


def _assign_record_types(pages: DataFrame) -> DataFrame:
    """Mark pages as responses or revisits. To avoid skew, only ids are shuffled by digest, and payloads by `page_id`."""
    pages = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    )
    pages = pages.where("page_id IS NOT NULL").withColumn(
        "payload_digest", sha2("payload", 256)
    )
    digests = pages.groupBy("page_id").agg(
        *aliased_columns(least="min(struct(payload_digest, length(payload) AS size))")
    )
    digests = checkpoint_and_cleanup(
        digests.where(f"least.size >= {MIN_REVISIT_BYTES}").select(
            "page_id", "least.payload_digest"
        )
    )
    responses = digests.groupBy("payload_digest").agg(
        *aliased_columns(refers_to="min(page_id)", pages="count(*)")
    )
    revisits = attach(digests, responses.where("pages > 1"), "payload_digest").where(
        "page_id != refers_to"
    )
    return (
        repartition_fixed(pages, "page_id")
        .join(revisits.select("page_id", "refers_to"), "page_id", "left")
        .selectExpr(
            "*", f"if(refers_to IS NULL, '{RESPONSE}', '{REVISIT}') AS record_type"
        )
        .sortWithinPartitions("page_id", "payload_digest", "url")
    )


def _parse_record_metadata(member: bytes) -> dict:
    fields, payload = warc_records.parse_record(member)
    return {
        "page_id": (
            int(fields["warc-page-number"]) if "warc-page-number" in fields else None
        ),
        "url": fields.get("warc-target-uri"),
        "record_type": fields["warc-type"],
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha256:")
        or None,
        "record_id": fields["warc-record-id"],
        "refers_to_record": fields.get("warc-refers-to"),
        "payload": None if fields["warc-type"] == REVISIT else payload,
    }
