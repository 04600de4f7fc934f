"""The landing zone for incoming files, backed by either a table of files or a file system folder.

Every file has a ``file_path`` and a ``delivery`` number that identifies the delivery it arrived in.
"""

import math
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadledger.functions.columns import all_of, column, null
from loadledger.functions.csv_text import split_lines
from loadledger.session import materialize
from loadledger.skew import broadcast_if_small, broadcast_limit
from loadledger.sources.filesystem import Folder
from loadledger.sources.tables import read_table, table_path
from loadledger.tally import RowMetrics

HeaderReader = Callable[[Column], Column]

# With this much input per core, no single file in a landing table can cause a significant straggler task.
_EVEN_BYTES_PER_CORE = 128 * 2**20
_RECORDS_PER_BLOCK = 1024
_FIXED_BYTES_PER_SPLIT = 256
_PLAIN_FOLDER = re.compile(r"(?:[\w =-]+/)+")
# Maximum number of paths in a pushed-down IN filter, which lets the scan skip non-matching files and row groups.
MOST_LISTED_PATHS = 1000


class Landing(ABC):
    """A set of files in the landing zone."""

    @abstractmethod
    def select(self, prefix: str = "", suffix: str = "") -> Self:
        """Filter files by path prefix and suffix."""

    @abstractmethod
    def where(self, condition: Column) -> Self:
        """Filter files by a condition on ``file_path`` and ``delivery``."""

    @abstractmethod
    def only(self, manifest_df: DataFrame) -> Self:
        """Keep the files whose ``file_path`` is in ``manifest_df`` and take their ``delivery`` from it."""

    @abstractmethod
    def files(self) -> DataFrame:
        """Return one row per file: ``file_path``, ``delivery``, ``modified_at`` and the full ``file_text``."""

    @abstractmethod
    def lines(self, parse_header: HeaderReader | None = None) -> DataFrame:
        """Return one row per non-empty ``line``, with ``file_path``, ``delivery`` and ``line_no``.

        Empty lines count toward ``line_no``. ``is_header`` marks each file's first non-empty line. If given,
        ``parse_header`` parses that line and every row gets the result as ``header``; it runs per file, not per line.
        """

    def bare_lines(self, keep_columns: Sequence[str] = ()) -> DataFrame:
        """Return each non-empty ``line``, unnumbered. ``keep_columns`` may add ``file_path`` or ``delivery``."""
        return self.lines().select(*keep_columns, "line")

    def balance(self, records_df: DataFrame) -> DataFrame:
        """Repartition records extracted from whole files if a single large file could cause skew."""
        return records_df


@dataclass(frozen=True)
class LandingTable(Landing):
    """Files stored as the ``rows`` of a table. If ``uneven``, records are repartitioned in blocks before parsing."""

    rows: DataFrame
    uneven: bool = False

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Self:
        """Read the ``landing_files`` table. A large table has enough splits to avoid skew, so it is not shuffled."""
        size_bytes = Folder(spark, table_path(data_dir, "landing_files")).size()
        needs_rebalance = (
            size_bytes < _EVEN_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        return cls(read_table(spark, data_dir, "landing_files"), needs_rebalance)

    def select(self, prefix: str = "", suffix: str = "") -> Self:
        return self.where(_path_filter(prefix, suffix))

    def where(self, condition: Column) -> Self:
        return replace(self, rows=self.rows.where(condition))

    def only(self, manifest_df: DataFrame) -> Self:
        df = self.rows.where(_listed_paths_filter(manifest_df))
        return replace(
            self,
            rows=_reassign_deliveries(
                df, broadcast_if_small(manifest_df.select("file_path", "delivery"))
            ),
        )

    def files(self) -> DataFrame:
        return self.rows

    def lines(self, parse_header: HeaderReader | None = None) -> DataFrame:
        first_line = F.col("first_line")
        header = parse_header(first_line) if parse_header else null("string")
        with_header_df = (
            self.rows.select(
                "file_path", "delivery", split_lines(F.col("file_text")).alias("lines")
            )
            .withColumn("first_line", F.get(F.array_remove("lines", ""), 0))
            .withColumns(
                {"header": header, "header_no": F.array_position("lines", first_line)}
            )
        )
        # With an inner explode, Spark would split every file a second time just to check that the array is non-empty.
        exploded_df = with_header_df.select(
            "*", F.posexplode_outer("lines").alias("position", "line")
        )
        return self.balance(
            _non_empty_lines(exploded_df, F.col("position").cast("bigint") + 1)
        )

    def balance(self, records_df: DataFrame) -> DataFrame:
        if not self.uneven:
            return records_df
        return records_df.repartition(
            "file_path", F.floor(F.col("line_no") / _RECORDS_PER_BLOCK)
        )


@dataclass(frozen=True)
class LandingFolder(Landing):
    """Files found recursively under ``root``. Lines are read in splits, so files can be arbitrarily large.

    ``delivery_pattern`` is a regular expression whose first group captures the delivery number from a file's relative
    path, such as ``drop([0-9]+)/``; a path without one fails the job. Without a pattern, the files form a single
    unnumbered delivery that is loaded on every run. As usual, Spark ignores empty files and names that start with a
    dot or an underscore.
    """

    spark: SparkSession
    root: str
    delivery_pattern: str | None = None
    prefix: str = ""
    suffix: str = ""
    conditions: tuple[Column, ...] = ()
    listed: DataFrame | None = None

    def select(self, prefix: str = "", suffix: str = "") -> Self:
        """Filter by path, omitting predicates the file listing guarantees, as Spark would re-evaluate them per line."""
        filtered = replace(
            self, prefix=self.prefix or prefix, suffix=self.suffix or suffix
        )
        listing_covers_prefix = not self.prefix and _PLAIN_FOLDER.fullmatch(prefix)
        return filtered.where(
            _path_filter(
                "" if listing_covers_prefix else prefix, self.suffix and suffix
            )
        )

    def where(self, condition: Column) -> Self:
        return replace(self, conditions=(*self.conditions, condition))

    def only(self, manifest_df: DataFrame) -> Self:
        filtered = self.where(_listed_paths_filter(manifest_df))
        return replace(
            filtered,
            listed=broadcast_if_small(manifest_df.select("file_path", "delivery")),
        )

    def files(self) -> DataFrame:
        return _reassign_deliveries(self._scan("binaryFile"), self.listed).select(
            "file_path",
            "delivery",
            F.convert_timezone(None, F.lit("UTC"), "modificationTime").alias(
                "modified_at"
            ),
            F.col("content").cast("string").alias("file_text"),
        )

    def size(self) -> int:
        """Return the total size of the files in bytes, using only the file listing."""
        return (
            _reassign_deliveries(self._scan("binaryFile"), self.listed)
            .agg(F.sum("length"))
            .first()[0]
            or 0
        )

    def lines(self, parse_header: HeaderReader | None = None) -> DataFrame:
        """Number lines in two scans: count the lines in each split, then derive line numbers from those counts.

        The counts are broadcast to avoid shuffling the lines. If they exceed the broadcast limit, the files are read
        in as many groups as needed.
        """
        self._fix_split_size()
        lines_df = self._scan("text").select(
            F.col("_metadata.file_path").alias("uri"),
            F.col("_metadata.file_block_start").alias("split"),
            F.col("_metadata.file_block_length").alias("split_length"),
            F.monotonically_increasing_id().alias("position"),
            _strip_carriage_return(F.col("value")).alias("line"),
        )
        estimated_bytes = F.sum(
            F.octet_length(F.concat_ws("", "uri", "file_path", "header"))
            + _FIXED_BYTES_PER_SPLIT
        )
        metrics = RowMetrics(
            {"bytes": estimated_bytes, "files": F.count_if(F.col("split") == 0)}
        )
        splits_df = self._locate(
            _compute_split_offsets(lines_df, keep_header=parse_header is not None),
            F.col("uri"),
        )
        splits_df = materialize(
            metrics.watch(_reassign_deliveries(splits_df, self.listed)), "splits"
        )
        stats = metrics.results()
        num_groups = min(
            stats["files"],
            math.ceil(stats["bytes"] / max(1, broadcast_limit(self.spark))),
        )
        if num_groups > 1:
            group_id = F.pmod(
                F.xxhash64("file_path", F.lit(len(self.conditions))), F.lit(num_groups)
            )
            return reduce(
                DataFrame.union,
                (
                    self.where(group_id == i).lines(parse_header)
                    for i in range(num_groups)
                ),
            )
        if parse_header:
            splits_df = splits_df.withColumn("header", parse_header(F.col("header")))
        return _non_empty_lines(
            lines_df.join(F.broadcast(splits_df), ["uri", "split"]), _line_number()
        )

    def bare_lines(self, keep_columns: Sequence[str] = ()) -> DataFrame:
        lines_df = _reassign_deliveries(self._scan("text"), self.listed).select(
            *keep_columns, _strip_carriage_return(F.col("value")).alias("line")
        )
        return lines_df.where(F.col("line") != "")

    def parquet_schema(self) -> StructType:
        """Return the merged schema of the Parquet files, reading only their footers."""
        return self._load("parquet", mergeSchema=True).schema

    def parquet_rows(self, schema: StructType) -> DataFrame:
        """Read the Parquet files, adding ``file_path`` and ``delivery``. Columns missing from a file are null.

        Without ``delivery_pattern``, the delivery comes from a ``delivery`` column, falling back to a partition
        folder of that name if there is one.
        """
        data_schema = StructType(
            [field for field in schema if field.name != "delivery"]
        )
        df = self._load("parquet", schema=schema).select("*", "_metadata")
        column_delivery = df["delivery"] if "delivery" in schema.names else null("int")
        path_delivery = F.nullif(
            F.regexp_extract("file_path", "(?:^|/)delivery=([0-9]+)/", 1), F.lit("")
        )
        df = self._locate(
            df.withColumn("_given", column_delivery), F.col("_metadata.file_path")
        )
        df = df.where(all_of(self.conditions))
        delivery = F.coalesce(
            "delivery", F.col("_given").cast("int"), path_delivery.cast("int")
        ).alias("delivery")
        return _reassign_deliveries(
            df.select("file_path", delivery, *map(column, data_schema.names)),
            self.listed,
        )

    def _fix_split_size(self) -> None:
        """Pin the split size so both scans get identical splits. By default it varies with the available cores."""
        config_key = "spark.sql.files.minPartitionNum"
        if self.spark.conf.get(config_key, None) is None:
            self.spark.conf.set(config_key, self.spark.sparkContext.defaultParallelism)

    def _scan(self, file_format: str) -> DataFrame:
        """Scan the matching files. The filters depend only on the path, so Spark prunes other files unopened."""
        df = self._load(file_format, lineSep="\n").select("*", "_metadata")
        return self._locate(df, F.col("_metadata.file_path")).where(
            all_of(self.conditions)
        )

    def _load(self, file_format: str, **options) -> DataFrame:
        folder = f"{self.root}/{self.prefix.rpartition('/')[0]}"
        options |= {"recursiveFileLookup": True, "pathGlobFilter": f"*{self.suffix}"}
        return self.spark.read.load(folder, file_format, **options)

    def _locate(self, df: DataFrame, uri: Column) -> DataFrame:
        root_uri = Folder(self.spark, self.root).uri().rstrip("/")
        decoded_uri = F.when(
            uri.contains("%"), F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
        ).otherwise(uri)
        path = F.substr(decoded_uri, F.lit(len(root_uri) + 2))
        delivery = null("int")
        if self.delivery_pattern is not None:
            path_delivery = F.regexp_extract(path, self.delivery_pattern, 1).try_cast(
                "int"
            )
            delivery = F.coalesce(
                path_delivery,
                F.raise_error(F.concat(F.lit("no delivery number in "), path)),
            )
        return df.withColumns({"file_path": path, "delivery": delivery})


def locate(
    spark: SparkSession, folder: str, file_format: str, landing: Landing | None = None
) -> Landing:
    """Select files of one format in ``folder``: a path prefix within ``landing`` if given, else a file system path."""
    suffix = f".{file_format}"
    return (
        LandingFolder(spark, folder).select(suffix=suffix)
        if landing is None
        else landing.select(folder, suffix)
    )


def _path_filter(prefix: str, suffix: str) -> Column:
    path = F.col("file_path")
    return all_of(
        matches(affix)
        for matches, affix in ((path.startswith, prefix), (path.endswith, suffix))
        if affix
    )


def _listed_paths_filter(manifest_df: DataFrame) -> Column:
    """Build a pushdown filter on ``file_path``: an IN list, or a min/max range if there are too many paths."""
    paths = [
        row.file_path
        for row in manifest_df.select("file_path").take(MOST_LISTED_PATHS + 1)
    ]
    if len(paths) <= MOST_LISTED_PATHS:
        return F.col("file_path").isin(paths)
    return F.col("file_path").between(
        *manifest_df.agg(F.min("file_path"), F.max("file_path")).first()
    )


def _reassign_deliveries(df: DataFrame, manifest_df: DataFrame | None) -> DataFrame:
    if manifest_df is None:
        return df
    return (
        df.drop("delivery")
        .join(manifest_df, "file_path")
        .select(*map(column, df.columns))
    )


def _strip_carriage_return(line: Column) -> Column:
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def _non_empty_lines(lines_df: DataFrame, line_no: Column) -> DataFrame:
    is_header = line_no.eqNullSafe(F.col("header_no")).alias("is_header")
    columns = [
        "file_path",
        "delivery",
        line_no.alias("line_no"),
        "line",
        "header",
        is_header,
    ]
    return lines_df.where(F.col("line") != "").select(columns)


def _compute_split_offsets(lines_df: DataFrame, keep_header: bool) -> DataFrame:
    """Compute each split's offset from ``position`` to line number, plus the file's header and its line number.

    Aggregating strings forces a sort-based aggregation, so the header text is only kept when needed.
    """
    non_empty_position = F.when(F.col("line") != "", F.col("position"))
    splits_df = lines_df.groupBy("uri", "split").agg(
        F.count("*").alias("line_count"),
        F.max("split_length").alias("counted_length"),
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
        F.min(non_empty_position).alias("opening_position"),
        (F.min_by("line", non_empty_position) if keep_header else null("string")).alias(
            "opening_line"
        ),
    )
    file_window = Window.partitionBy("uri").orderBy("split")
    return splits_df.withColumn(
        "line_offset", F.sum("line_count").over(file_window) - F.col("last_position")
    ).select(
        "uri",
        "split",
        "counted_length",
        "first_position",
        "last_position",
        "line_offset",
        F.first("opening_line", ignorenulls=True).over(file_window).alias("header"),
        F.min(F.col("opening_position") + F.col("line_offset"))
        .over(file_window)
        .alias("header_no"),
    )


def _line_number() -> Column:
    """Compute the line number. If the two scans' splits differ, fail the job rather than lose or misnumber lines."""
    position = F.col("position")
    same_split_length = F.col("split_length") == F.col("counted_length")
    matches_first_scan = same_split_length & position.between(
        F.col("first_position"), F.col("last_position")
    )
    mismatch_error = F.raise_error(
        "the spark.sql.files settings changed while landed files were being read"
    )
    return F.when(matches_first_scan, position + F.col("line_offset")).otherwise(
        mismatch_error
    )
