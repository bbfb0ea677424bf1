"""Discover landing files and read their values as strings, using each file's own header or keys.

Spark's file sources skip names starting with ``_`` or ``.``, fail on some names, and hold every
path on the driver. This module tracks files as DataFrame rows, and lists and reads them in tasks.
"""

import io
import json
import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from functools import partial
from itertools import batched, chain

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    map_filter,
    map_keys,
    nullif,
    sequence,
    to_json,
    try_element_at,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tillhouse.session import checkpoint
from tillhouse.shipping import ship_package
from tillhouse.sources import csv_records, paths
from tillhouse.sources.feeds import FEEDS, LINEAGE_COLUMNS, Feed, find_feed_for_path
from tillhouse.sources.json_records import read_records

FILES_SCHEMA = (
    StructType()
    .add("source_file", StringType())
    .add("feed", StringType())
    .add("size", LongType())
    .add("header", ArrayType(StringType()))
    .add("body_start", LongType())
)

# In each batch, up to this many of the most frequent fields get their own column. Any remaining
# fields are stored as a JSON object in an overflow column.
MAX_COLUMNS = 1_000
OTHER_FIELDS = "other_fields"

CSV_BYTES_PER_PART = 32 << 20

_ENTRIES_SCHEMA = StructType([FILES_SCHEMA["source_file"], FILES_SCHEMA["size"]])
_RECORDS_SCHEMA = StructType([FILES_SCHEMA["source_file"]]).add(
    "record", MapType(StringType(), StringType())
)
_FOLDERS_PER_TASK = 4
_FILES_PER_TASK = 200
_ROWS_PER_BATCH = 10_000

Batches = Iterator[pa.RecordBatch]
# (path relative to the root, file size in bytes). The size is None for a directory.
Entry = tuple[str, int | None]


class LandingFolder:
    """The landing zone where the regional source systems deliver their files.

    It can be on any file system that PyArrow can open from the executors. Until a file is fully
    written, producers should use a name that matches no feed, such as one ending in ``.tmp``.
    """

    def __init__(self, spark: SparkSession, root: str):
        ship_package(spark)
        self.spark = spark
        self._tree = _FileTreeReader(
            re.sub("^s3a:", "s3:", paths.qualify_path(spark, root))
        )

    def new_files(
        self, feeds: Collection[Feed], known_files_df: DataFrame
    ) -> DataFrame:
        """Recursively list the feeds' files not in ``known_files_df``, as ``FILES_SCHEMA`` rows.

        One task lists the top levels until there are enough directories to distribute, then those
        subtrees are listed in parallel. Only the header of each new CSV file is read.
        """
        num_tasks = self.spark.sparkContext.defaultParallelism
        list_top_entries = partial(
            self._tree.top_entries, folders_wanted=_FOLDERS_PER_TASK * num_tasks
        )
        entries_df = self.spark.range(0, 1, 1, 1).mapInArrow(
            list_top_entries, _ENTRIES_SCHEMA
        )
        list_files = partial(self._tree.files, feeds=feeds)
        files_df = entries_df.repartition(num_tasks, "source_file").mapInArrow(
            list_files, _ENTRIES_SCHEMA
        )
        return files_df.join(known_files_df, "source_file", "left_anti").mapInArrow(
            self._tree.describe, FILES_SCHEMA
        )

    @staticmethod
    def tasks_by_feed(files_df: DataFrame) -> dict[Feed, int]:
        """Return the task count for each feed in ``files_df``, based on its size and file count."""
        totals = files_df.groupBy("feed").agg(F.sum("size"), count("*")).collect()
        return {
            FEEDS[name]: max(
                total_bytes // CSV_BYTES_PER_PART, file_count // _FILES_PER_TASK
            )
            + 1
            for name, total_bytes, file_count in totals
        }

    def read(self, feed: Feed, files_df: DataFrame, num_tasks: int) -> DataFrame:
        """Read the feed's files listed in ``files_df``, adding ``source_file`` to each record."""
        read_files = self._read_json if feed.is_json else self._read_csv
        return read_files(files_df.where(col("feed") == feed.name), num_tasks)

    def _read_csv(self, files_df: DataFrame, num_tasks: int) -> DataFrame:
        """Read CSV files with differing headers in one pass, splitting large files across tasks."""
        names = _select_column_names(files_df, col("header"))
        max_offset = greatest("body_start", col("size") - 1)
        splits_df = files_df.withColumn(
            "start",
            explode(sequence("body_start", max_offset, lit(CSV_BYTES_PER_PART))),
        ).withColumn("size", least(col("size") - col("start"), lit(CSV_BYTES_PER_PART)))
        schema = StructType(
            [StructField(name, StringType()) for name in (*names, "source_file")]
        )
        partitioned_df = splits_df.repartition(num_tasks, "source_file", "start")
        return partitioned_df.mapInArrow(
            partial(self._tree.csv_rows, names=names), schema
        )

    def _read_json(self, files_df: DataFrame, num_tasks: int) -> DataFrame:
        """Stream each JSON file once in a single task, since JSON values are not splittable."""
        partitioned_df = files_df.repartition(num_tasks, "source_file")
        parsed_df = checkpoint(
            partitioned_df.mapInArrow(self._tree.json_rows, _RECORDS_SCHEMA)
        )
        malformed_df = parsed_df.where("record IS NULL")
        records_df = parsed_df.join(malformed_df, "source_file", "left_anti").union(
            malformed_df
        )
        names = _select_column_names(records_df, map_keys("record"))
        exprs = {name: try_element_at("record", lit(name)) for name in names}
        if OTHER_FIELDS in names:
            overflow_fields = map_filter(
                "record", lambda k, v: ~k.isin(names) & isnotnull(v)
            )
            exprs[OTHER_FIELDS] = nullif(to_json(overflow_fields), lit("{}"))
        return records_df.select(
            *(expr.alias(name) for name, expr in exprs.items()), "source_file"
        )


def _select_column_names(df: DataFrame, names: Column) -> list[str]:
    counts_df = df.select(explode(names).alias("name")).groupBy("name").count()
    top_names = [
        name
        for name, _ in counts_df.orderBy(desc("count"), "name").take(MAX_COLUMNS + 1)
    ]
    return sorted(top_names[:MAX_COLUMNS]) + [OTHER_FIELDS] * (
        len(top_names) > MAX_COLUMNS
    )


def _escape_column_name(name: str) -> str:
    """Rename a source field if its name is empty or collides with a column added by ingestion."""
    return (
        f"{name}_as_sent"
        if name in (*LINEAGE_COLUMNS, OTHER_FIELDS)
        else name or "unnamed"
    )


class _FileTreeReader:
    """Executor-side functions for listing and reading files in a directory tree."""

    def __init__(self, uri: str):
        self._uri = uri

    def top_entries(self, _: Batches, folders_wanted: int) -> Batches:
        """List the tree breadth-first until a level has at least ``folders_wanted`` directories.

        Returns the files found so far, followed by that level's directories.
        """
        file_system, root = self._open()

        def iter_entries() -> Iterator[Entry]:
            pending_dirs = [""]
            while 0 < len(pending_dirs) < folders_wanted:
                current_dirs, pending_dirs = pending_dirs, []
                for folder in current_dirs:
                    for path, size in _list_entries(
                        file_system, root, folder, recursive=False
                    ):
                        if size is None:
                            pending_dirs.append(path)
                        else:
                            yield path, size
            yield from ((folder, None) for folder in pending_dirs)

        return _to_record_batches(iter_entries(), _ENTRIES_SCHEMA)

    def files(self, batches: Batches, feeds: Collection[Feed]) -> Batches:
        """Expand directory entries recursively and return all files that match ``feeds``."""
        file_system, root = self._open()
        entries = chain.from_iterable(
            (
                _list_entries(file_system, root, path, recursive=True)
                if size is None
                else [(path, size)]
            )
            for path, size in _rows(batches, "size")
        )
        feed_files = (
            entry
            for entry in entries
            if entry[1] is not None and find_feed_for_path(entry[0]) in feeds
        )
        return _to_record_batches(feed_files, _ENTRIES_SCHEMA)

    def describe(self, batches: Batches) -> Batches:
        """Add each file's feed name and, for CSV files, the header and body offset."""
        file_system, root = self._open()

        def describe_file(path: str, size: int) -> tuple:
            feed = find_feed_for_path(path)
            header = []
            body_start = 0
            if not feed.is_json:
                with file_system.open_input_file(root + path) as file:
                    header, body_start = csv_records.read_header(file)
            return (
                path,
                feed.name,
                size,
                [*map(_escape_column_name, header)],
                body_start,
            )

        return _to_record_batches(
            (describe_file(*row) for row in _rows(batches, "size")), FILES_SCHEMA
        )

    def csv_rows(self, batches: Batches, names: Sequence[str]) -> Batches:
        """Parse CSV file splits into record batches with the given columns and ``source_file``."""
        file_system, root = self._open()
        for path, header, start, size in _rows(batches, "header", "start", "size"):
            if not header:
                continue
            with file_system.open_input_file(root + path) as file:
                lines = csv_records.read_lines_in_range(file, start, start + size)
            columns_by_name = defaultdict(list)
            for name, column in zip(header, csv_records.parse_columns(lines, header)):
                columns_by_name[name].append(column)
            values = {
                name: pc.coalesce(*columns) for name, columns in columns_by_name.items()
            }
            if overflow_names := sorted(values.keys() - set(names)):
                values[OTHER_FIELDS] = _to_json_array(
                    pa.table(values).select(overflow_names)
                )
            null_column = pa.nulls(len(lines), pa.string())
            columns = {name: values.get(name, null_column) for name in names}
            yield pa.record_batch(
                columns | {"source_file": pa.repeat(path, len(lines))}
            )

    def json_rows(self, batches: Batches) -> Batches:
        """Parse JSON files into one map per record. A final null record marks a malformed file."""
        file_system, root = self._open()

        def iter_records() -> Iterator[tuple]:
            for (path,) in _rows(batches):
                stream = file_system.open_input_stream(root + path, compression=None)
                with io.TextIOWrapper(
                    stream, "utf-8-sig", "replace", newline=""
                ) as file:
                    for record in read_records(file):
                        yield path, record and dict(
                            zip(map(_escape_column_name, record), record.values())
                        )

        return _to_record_batches(iter_records(), _RECORDS_SCHEMA)

    def _open(self) -> tuple[fs.FileSystem, str]:
        file_system, root = fs.FileSystem.from_uri(self._uri)
        return file_system, root.rstrip("/") + "/"


def _list_entries(
    file_system: fs.FileSystem, root: str, folder: str, recursive: bool
) -> Iterator[Entry]:
    for entry in file_system.get_file_info(
        fs.FileSelector(root + folder, recursive=recursive)
    ):
        if entry.type in (fs.FileType.File, fs.FileType.Directory):
            yield entry.path.removeprefix(root), entry.size if entry.is_file else None


def _rows(batches: Batches, *names: str) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(batch[name].to_pylist() for name in ("source_file", *names)))


def _to_record_batches(rows: Iterator[tuple], schema: StructType) -> Batches:
    for chunk in batched(rows, _ROWS_PER_BATCH):
        yield pa.record_batch(list(zip(*chunk)), schema=to_arrow_schema(schema))


def _to_json_array(table: pa.Table) -> pa.Array:
    records = (
        {name: value for name, value in row.items() if value}
        for row in table.to_pylist()
    )
    json_strings = (
        json.dumps(row, ensure_ascii=False, separators=(",", ":")) for row in records
    )
    return pa.array(
        [None if text == "{}" else text for text in json_strings], pa.string()
    )
