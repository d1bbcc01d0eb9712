"""Read and write the Parquet tables in a warehouse directory."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbflow.operators.conform import union_all
from kerbflow.session import setting
from kerbflow.sources import filesystem
from kerbflow.sources.catalog import define_view
from kerbflow.sources.scratch import new_scratch_path

# Partition discovery runs one task per directory, and the task overhead outweighs the listing.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
# Recovery relies on the _SUCCESS marker, so write it regardless of the cluster configuration.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# Optional column for partition rewrites: each group is written back by the same number of tasks
# that staged it. A task must not contain rows from more than one group.
FILE_GROUP = "file_group"
# Input split size used when files must be distributed evenly across tasks.
_CHUNK_BYTES = 16 * 2**20
# Spark sizes tasks by compressed bytes, but sorting the rows takes 10 to 20 times as much memory.
_MAX_TASK_BYTES = 32 * 2**20


def allow_small_tasks(spark: SparkSession) -> AbstractContextManager:
    """Lower AQE's minimum partition size so a small write to many partitions can use every core.

    The cost of such a write depends on the number of files rather than the data size.
    """
    return setting(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "16k"
    )


@contextmanager
def bounded_tasks(
    spark: SparkSession, wanted_bytes: int = _MAX_TASK_BYTES
) -> Iterator[None]:
    """Cap the task size so that larger writes use more tasks and each can sort in memory."""
    task_bytes = min(wanted_bytes, _MAX_TASK_BYTES)
    with (
        setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", task_bytes),
        # A rebalance cannot split one map task's output for a single shuffle partition.
        setting(spark, "spark.sql.files.maxPartitionBytes", _CHUNK_BYTES),
    ):
        yield


@contextmanager
def merged_groups(
    stored: DataFrame, groups: Iterable[tuple[Column, int]]
) -> Iterator[DataFrame]:
    """Coalesce each group of a table's files and yield their union, to be written in the context.

    Each group is a file-pruning predicate and a maximum task count. Rows are tagged with their
    group's index in `FILE_GROUP` and are not shuffled. With no groups, yields ``stored`` unchanged.
    """
    spark = stored.sparkSession
    scans = [
        stored.filter(file_filter)
        .withColumn(FILE_GROUP, F.lit(group_id))
        .coalesce(max_tasks)
        for group_id, (file_filter, max_tasks) in enumerate(groups)
    ]
    with (
        # Otherwise Spark runs a union of single-partition inputs as one task.
        setting(spark, "spark.sql.unionOutputPartitioning", "false"),
        # Tasks get equal numbers of splits, so small-file splits must be as full as the others.
        setting(spark, "spark.sql.files.maxPartitionBytes", _CHUNK_BYTES),
        setting(spark, "spark.sql.files.openCostInBytes", "64k"),
    ):
        yield union_all(scans or [stored])


@dataclass(frozen=True)
class Layout:
    """A table's physical layout: its partition columns and the sort order within files.

    Rows are rebalanced with :meth:`gather` before a partitioned write, unless ``gathered`` marks
    them as already distributed by partition.
    """

    partition_by: Sequence[str] = ()
    cluster_by: Sequence[str] = ()
    gathered: bool = False

    def gather(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` by the partition columns to avoid writing many small files.

        Unlike ``repartition``, a rebalance lets Spark split a skewed partition across tasks.
        """
        return rows.hint("rebalance", *self.partition_by)

    @contextmanager
    def writer(self, rows: DataFrame) -> Iterator[DataFrameWriter]:
        """Yield a Parquet writer for ``rows`` with this layout, to be used inside the context."""
        if not self.partition_by:
            yield rows.write.format("parquet")
            return
        rows = rows if self.gathered else self.gather(rows)
        rows = rows.sortWithinPartitions(*self.partition_by, *self.cluster_by)
        with allow_small_tasks(rows.sparkSession), bounded_tasks(rows.sparkSession):
            yield rows.write.format("parquet").partitionBy(*self.partition_by)


UNPARTITIONED = Layout()


@dataclass(frozen=True)
class Warehouse:
    """A collection of tables stored at ``<root>/<name>``.

    A table that must stay readable during a rebuild is *published* instead. Its versions (editions)
    alternate between the directories ``<name>.editions/0`` and ``1``, and the latest marker file
    next to them identifies the current version. :meth:`path` resolves both kinds of table.

    If ``namespace`` is set, each replaced table is also registered under it in the catalog.
    """

    spark: SparkSession
    root: str
    namespace: str | None = None

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Return the warehouse at ``root``, defaulting to a new one in shared scratch storage."""
        return cls(spark, root or new_scratch_path(spark, "warehouse"))

    def path(self, table: str) -> str:
        """Resolve a table's current directory, or a subpath given as ``<table>/<subpath>``."""
        name, separator, subpath = table.partition("/")
        return self._folder(name, self.edition(name)) + separator + subpath

    def edition(self, table: str) -> int:
        """Return a table's current version, which is the number of times it has been published."""
        return len(
            filesystem.glob_paths(
                self.spark, f"{self.root}/{table}.editions/published-*"
            )
        )

    def has(self, table: str) -> bool:
        return filesystem.exists(self.spark, self.path(table))

    def has_partitions(self, table: str, column: str) -> bool:
        """Return whether ``column`` is the table's top-level partition column."""
        return filesystem.glob_exists(self.spark, f"{self.path(table)}/{column}=*")

    def is_complete(self, table: str) -> bool:
        """Return whether the table's last overwrite completed, based on its ``_SUCCESS`` marker."""
        return self.has(f"{table}/_SUCCESS")

    def partitions_are_complete(self, table: str, column: str) -> bool:
        """Like :meth:`is_complete`, for a table whose partitions are overwritten individually."""
        partition_glob = f"{self.path(table)}/{column}=*"
        success_markers = filesystem.glob_paths(
            self.spark, f"{partition_glob}/_SUCCESS"
        )
        return len(success_markers) == len(
            filesystem.glob_paths(self.spark, partition_glob)
        )

    def read(self, table: str, schema: StructType) -> DataFrame:
        """Read a table, which may be empty, with its columns in ``schema`` order."""
        with setting(
            self.spark,
            _LISTING_PARALLELISM_KEY,
            self.spark.sparkContext.defaultParallelism,
        ):
            return (
                self.spark.read.schema(schema)
                .parquet(self.path(table))
                .select(*schema.names)
            )

    def read_or_empty(self, table: str, schema: StructType) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist."""
        if self.has(table):
            return self.read(table, schema)
        return self.spark.range(0).limit(0).to(schema)

    def replace(
        self, table: str, rows: DataFrame, layout: Layout = UNPARTITIONED
    ) -> None:
        """Overwrite an entire table, dropping all of its existing partitions."""
        self._overwrite(self.path(table), table, rows, layout)

    def publish(
        self, table: str, rows: DataFrame, layout: Layout = UNPARTITIONED
    ) -> None:
        """Write a new version of a table, then switch to it atomically.

        Readers see the current version until the switch, even if the write fails, and ``rows`` may
        be derived from it. Its files remain for in-flight readers until the next publish reuses
        the directory.
        """
        # If the previous publish was interrupted in its last step, the catalog still points to the
        # directory that is about to be overwritten.
        self._name_current_edition(table)
        next_version = self.edition(table) + 1
        catalog_table = f"{table}_edition_{next_version % 2}"
        self._overwrite(self._folder(table, next_version), catalog_table, rows, layout)
        filesystem.mark(
            self.spark, f"{self.root}/{table}.editions/published-{next_version}"
        )
        self._name_current_edition(table)

    def store(
        self, table: str, rows: DataFrame, layout: Layout = UNPARTITIONED
    ) -> DataFrame:
        """Overwrite an entire table and read it back."""
        self.replace(table, rows, layout)
        return self.read(table, rows.schema)

    def replace_partitions(self, table: str, rows: DataFrame, layout: Layout) -> None:
        """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
        with layout.writer(rows) as writer:
            writer.save(
                self.path(table), mode="overwrite", partitionOverwriteMode="dynamic"
            )

    def rewrite_partitions(self, table: str, rows: DataFrame, layout: Layout) -> None:
        """Like :meth:`replace_partitions`, for partitions that hold the only copy of their rows.

        Spark commits partitions one at a time, so an interruption can lose the one being swapped.
        The rows are therefore staged next to the table first, for :meth:`finish_rewrite` to recover.
        """
        self._overwrite(
            self._staging(table), None, rows, **{"parquet.block.size": _CHUNK_BYTES}
        )
        self._mark_rewrite(table, "staged")
        self.finish_rewrite(table, layout)

    def is_being_rewritten(self, table: str) -> bool:
        return self._rewrites(table, "staged") > self._rewrites(table, "finished")

    def finish_rewrite(self, table: str, layout: Layout) -> None:
        """Commit the staged partitions to the table if a rewrite is pending."""
        if not self.is_being_rewritten(table):
            return
        staged_df = self.spark.read.parquet(self._staging(table))
        groups = []
        if FILE_GROUP in staged_df.columns:
            file_name = F.col("_metadata.file_name")
            files_by_group = (
                staged_df.groupBy(FILE_GROUP, file_name).count().groupBy(FILE_GROUP)
            )
            for _, files in files_by_group.agg(F.collect_list("file_name")).collect():
                groups.append((file_name.isin(files), len(files)))
        with merged_groups(staged_df, groups) as rows:
            self.replace_partitions(table, rows.drop(FILE_GROUP), layout)
        self._mark_rewrite(table, "finished")
        self._overwrite(self._staging(table), None, self.spark.range(0))

    def append(
        self, table: str, rows: DataFrame, layout: Layout = UNPARTITIONED
    ) -> None:
        with layout.writer(rows) as writer:
            writer.save(self.path(table), mode="append")

    def _overwrite(
        self,
        directory: str,
        name: str | None,
        rows: DataFrame,
        layout: Layout = UNPARTITIONED,
        **options: int,
    ) -> None:
        path = filesystem.qualify_path(self.spark, directory)
        with layout.writer(rows) as writer:
            writer.options(
                path=path,
                partitionOverwriteMode="static",
                **SUCCESS_MARKER_OPTIONS,
                **options,
            )
            if self.namespace and name:
                writer.saveAsTable(f"{self.namespace}.{name}", mode="overwrite")
            else:
                writer.save(mode="overwrite")

    def _name_current_edition(self, table: str) -> None:
        current_table = f"{self.namespace}.{table}_edition_{self.edition(table) % 2}"
        if self.namespace and self.spark.catalog.tableExists(current_table):
            define_view(
                self.spark,
                f"{self.namespace}.{table}",
                f"SELECT * FROM {current_table}",
            )

    def _folder(self, table: str, version: int) -> str:
        return (
            f"{self.root}/{table}.editions/{version % 2}"
            if version
            else f"{self.root}/{table}"
        )

    def _staging(self, table: str) -> str:
        return f"{self.root}/{table}.rewrites/rows"

    def _rewrite_marker(self, table: str, status: str) -> str:
        return f"{self.root}/{table}.rewrites/edition-{self.edition(table)}-{status}"

    def _rewrites(self, table: str, status: str) -> int:
        """Count the rewrites of the current version that have reached ``status``."""
        return len(
            filesystem.glob_paths(
                self.spark, f"{self._rewrite_marker(table, status)}-*"
            )
        )

    def _mark_rewrite(self, table: str, status: str) -> None:
        rewrite_number = self._rewrites(table, status) + 1
        filesystem.mark(
            self.spark, f"{self._rewrite_marker(table, status)}-{rewrite_number}"
        )
