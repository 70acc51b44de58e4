"""Schemas and readers for the raw feeds that source systems deliver to the landing zone."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from opslake.sources import files, workbooks, xml_reports
from opslake.tables import DEVICES

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_DIRECTORY_ATTRIBUTES = """
    sam_account_name user_principal_name mail display_name given_name sn department title company
    office telephone_number mobile description manager member_of member cn ou group_type
    user_account_control last_logon_timestamp pwd_last_set when_created when_changed
    dns_host_name operating_system operating_system_version location
""".split()


@dataclass(frozen=True)
class Feed:
    """A raw feed, stored as the Parquet file or directory ``<name>.parquet`` in the landing zone.

    Attributes:
        name: Feed name.
        schema: Feed schema as a DDL string.
        encoded: Whether rows are much more expensive to decode than to shuffle.
        nested: Whether to look for files recursively in subdirectories.
        suffix: Extension of the original files, if the feed can be read directly from them.
        from_files: Function that converts the original files to the feed schema.
    """

    name: str
    schema: str
    encoded: bool = True
    nested: bool = False
    suffix: str | None = None
    from_files: Callable[[DataFrame], DataFrame] | None = None


DIRECTORY_ENTRIES = Feed(
    "directory_entries",
    "dn string, exported_at timestamp, object_class array<string>, object_sid binary, "
    + ", ".join(f"{name} array<string>" for name in _DIRECTORY_ATTRIBUTES),
)
CLOUD_USERS = Feed(
    "cloud_users",
    """user_id string, fetched_at timestamp, display_name string, user_principal_name string,
    department string, job_title string, account_enabled boolean, created_datetime timestamp,
    assigned_licenses array<struct<sku_id:string,disabled_plans:array<string>>>""",
    encoded=False,
)
SKU_NAMES = Feed("sku_names", "sku_id string, friendly_name string", encoded=False)
ODATA_PAGES = Feed(
    "odata_pages", "page_id bigint, fetched_at timestamp, entity string, body string"
)
RPC_PAGES = Feed(
    "rpc_pages", "page_id bigint, fetched_at timestamp, rpc_method string, body string"
)
TICKET_PAGES = Feed("ticket_pages", "page_id bigint, fetched_at timestamp, body string")
MONITOR_PROBLEMS = Feed(
    "monitor_problems",
    """eventid bigint, fetched_at timestamp, objectid string, name string, severity string,
    clock string, r_clock string, r_eventid string, acknowledged string, suppressed string,
    tags array<struct<tag:string,value:string>>,
    acknowledges array<struct<clock:string,message:string,username:string>>""",
    encoded=False,
)
ASSET_SHEET_ROWS = Feed(
    "asset_sheet_rows",
    "workbook string, sheet string, row_no int, cells array<string>",
    encoded=False,
)
ASSET_WORKBOOKS = Feed(
    "asset_workbooks",
    "workbook string, landed_at timestamp, content binary",
    suffix=".xlsx",
    from_files=workbooks.from_files,
)
THREAT_REPORTS = Feed(
    "threat_reports",
    "report_id bigint, landed_at timestamp, body string",
    suffix=".xml",
    from_files=xml_reports.from_files,
)
ENDPOINT_DEVICES = Feed("endpoint_devices", DEVICES.columns, encoded=False)
TOPIC_MESSAGES = Feed(
    "topic_messages",
    """msg_offset bigint, topic string, partition_no int, published_at timestamp,
    msg_key binary, msg_value binary""",
    nested=True,
)


@dataclass(frozen=True)
class Landing:
    """A directory of raw feeds.

    Attributes:
        spark: Session used to read the feeds.
        folder: Directory containing the feeds. For workbooks and threat reports, this can instead
            be a path or glob pattern for the original files, such as ``hardware/*.xlsx``.
        batch_bytes: Maximum bytes per micro-batch, although each batch reads at least one file. A
            larger backlog is processed over several batches.
    """

    spark: SparkSession
    folder: str
    batch_bytes: int = 256 * 2**30

    @classmethod
    def at(cls, spark: SparkSession, location: str | Landing) -> Landing:
        """Create a landing zone from a path, or return an existing instance unchanged."""
        return (
            location
            if isinstance(location, Landing)
            else cls(spark, str(location).rstrip("/"))
        )

    def path(self, feed: Feed) -> str:
        """Return the feed's Parquet path."""
        return f"{self.folder}/{feed.name}.parquet"

    def read(self, feed: Feed) -> DataFrame:
        """Read the entire feed as a batch DataFrame."""
        return self._load(self.spark.read, feed)

    def stream(self, feed: Feed) -> DataFrame:
        """Read the feed as a stream, starting from its oldest file and picking up new arrivals."""
        # By default, Spark ignores files that are more than a week older than the newest one.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        return self._load(reader.option("maxBytesPerTrigger", self.batch_bytes), feed)

    def _load(
        self, reader: DataFrameReader | DataStreamReader, feed: Feed
    ) -> DataFrame:
        if feed.suffix and self.folder.lower().endswith(feed.suffix):
            return feed.from_files(
                reader.format("binaryFile")
                .schema(_BINARY_FILE_SCHEMA)
                .load(self.folder)
            )

        path = pattern = self.path(feed)
        if isinstance(reader, DataStreamReader) and files.is_file(self.spark, path):
            # The streaming file source accepts a directory or glob, but not a single file path.
            pattern = f"{self.folder}/{{{feed.name}}}.parquet"
        df = reader.schema(feed.schema).parquet(
            pattern, recursiveFileLookup=feed.nested
        )

        # Feeds compress so well that a single scan task can take minutes to decode. Repartition
        # feeds that have too few splits to use every core. Large feeds are not shuffled.
        parallelism = self.spark.sparkContext.defaultParallelism
        if feed.encoded and files.has_too_few_splits(self.spark, path, parallelism):
            return df.repartition(parallelism)
        return df
