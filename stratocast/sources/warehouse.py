"""A warehouse folder: one Parquet table per model, read and written by name.

Tables live at ``<root>/<name>``.  Facts are partitioned by the UTC date of
their slot (``event_date``) and sorted by location and slot inside each
file, so lookups by day prune whole folders and lookups by location skip
row groups by their min/max statistics.  Upserts replace only the day
partitions a batch touches (dynamic partition overwrite); they are not
atomic across partitions, so every load is written to be safe to replay.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .journal import Files
from .turns import Turns


def _plain_columns(schema: T.StructType) -> dict:
    """Columns that files hold under their own names."""
    columns = {f.name: [[f.name, f.dataType.simpleString()]] for f in schema.fields}
    return {"columns": columns, "used": list(columns)}


class Warehouse:
    """Named Parquet tables under one root folder (shared storage on a cluster)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = Files(spark, self.root)
        self.turn = Turns(self.files).at

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _fs_path(self, name: str):
        return self.files.fs, self.files.path(self.path(name))

    def exists(self, name: str) -> bool:
        """True once a table holds committed data (a data file or a partition folder).

        Staging folders and markers (names starting with ``.`` or ``_``) of
        an unfinished write do not count.
        """
        fs, path = self._fs_path(name)
        if not fs.exists(path):
            return False
        return any(not s.getPath().getName().startswith((".", "_")) for s in fs.listStatus(path))

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The stored table, or None when it was never written.

        A caller who knows the ``schema`` of the files spares Spark a job that looks it up.
        """
        if not self.exists(name):
            return None
        return self._scan(name, self.path(name), schema=schema)

    def read_partitions(
        self, name: str, partition_col: str, values, schema: T.StructType | None = None
    ) -> DataFrame | None:
        """Only the listed partitions of a table, or None when none of them exists.

        The partition folders are named directly (with ``basePath``, so the
        partition column is kept), so reading a few days never lists the
        rest of the table's history.
        """
        if not values:
            return None
        paths = [f"{self.path(name)}/{partition_col}={v}" for v in values]
        existing = [p for p in paths if self.files.fs.exists(self.files.path(p))]
        if not existing:
            return None
        return self._scan(name, *existing, schema=schema)

    def partition_bytes(self, name: str, partition_col: str, values) -> list[int]:
        """The bytes that each of the listed partitions holds, 0 for a missing one."""
        fs, path = self.files.fs, self.files.path
        partitions = [path(f"{self.path(name)}/{partition_col}={v}") for v in values]
        return [fs.getContentSummary(p).getLength() if fs.exists(p) else 0 for p in partitions]

    def overwrite(
        self,
        name: str,
        df: DataFrame,
        partition_by: str | None = None,
        sort_by: Sequence[str] = (),
        ranged: bool = True,
    ) -> None:
        """Replace a table in full, optionally laid out by partition and sorted within files.

        With ``ranged``, the files of a partition hold ranges of the first sort
        column.  For that the rows are computed once more to sample them, so
        tables whose rows take long to compute do without.
        """
        writer_df = df
        if partition_by is not None:
            if ranged:
                writer_df = writer_df.repartitionByRange(partition_by, *sort_by[:1])
            else:
                writer_df = writer_df.hint("rebalance", partition_by)
            writer_df = writer_df.sortWithinPartitions(partition_by, *sort_by)
        elif sort_by:
            writer_df = writer_df.sortWithinPartitions(*sort_by)
        writer = writer_df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        if partition_by is not None:
            writer = writer.partitionBy(partition_by)
        writer.parquet(self.path(name))
        if self.files.exists(self._columns_file(name)):
            self.files.replace(self._columns_file(name), _plain_columns(df.schema))

    def replace_partition(self, name: str, df: DataFrame, partition_by: str, value: str) -> None:
        """Replace one partition, also by no rows at all; ``df`` comes without the partition column."""
        df.write.mode("overwrite").parquet(f"{self.path(name)}/{partition_by}={value}")

    def clear_partition(self, name: str, partition_by: str, value) -> None:
        """Leave a partition without rows, if there is one."""
        stored = self.read_partitions(name, partition_by, [value])
        if stored is not None:
            none = self.spark.createDataFrame([], stored.drop(partition_by).schema)
            self.replace_partition(name, self._as_stored(name, none), partition_by, value)

    # ------------------------------------------------------------ tables whose columns change

    def _columns_file(self, name: str) -> str:
        return f"table_columns/{name}"

    def follow_columns(self, name: str, schema: T.StructType) -> None:
        """From now on the table has exactly these columns and types, without rewriting stored files.

        A column that is new holds null in stored rows, also if an earlier one
        had its name; one that is left out is gone with its values; one that
        changes its type keeps them.  Each column therefore has a list of the
        names under which files hold it, the newest last: a new life or type of a
        column gets a new name, and reading takes the one that a row has.
        """
        known = self.files.read(self._columns_file(name))
        if known is None:
            stored = self.read(name)
            known = _plain_columns(schema if stored is None else stored.schema)
        used = list(known["used"])
        columns = {}
        for f in schema.fields:
            kind = f.dataType.simpleString()
            held = known["columns"].get(f.name, [])
            if not held or held[-1][1] != kind:
                own = f.name if f.name not in used else f"{f.name}__{len(used)}"
                used.append(own)
                held = [*held, [own, kind]]
            columns[f.name] = held
        now = {"columns": columns, "used": used}
        if now != known or not self.files.exists(self._columns_file(name)):
            self.files.replace(self._columns_file(name), now)

    def _scan(self, name: str, *paths: str, schema: T.StructType | None = None) -> DataFrame:
        reader = self.spark.read.option("basePath", self.path(name))
        known = self.files.read(self._columns_file(name))
        if known is None:
            return (reader if schema is None else reader.schema(schema)).parquet(*paths)
        held = {c: kinds for c, kinds in known["columns"].items()}
        schema = ", ".join(f"`{own}` {kind}" for kinds in held.values() for own, kind in kinds)
        table = reader.schema(schema).parquet(*paths)
        return table.select(
            *[
                F.coalesce(*[F.col(f"`{own}`").cast(kinds[-1][1]) for own, _ in reversed(kinds)]).alias(c)
                if len(kinds) > 1 else F.col(f"`{kinds[0][0]}`").alias(c)
                for c, kinds in held.items()
            ],
            *[c for c in table.columns if not any(c == own for kinds in held.values() for own, _ in kinds)],
        )

    def _as_stored(self, name: str, df: DataFrame) -> DataFrame:
        """Columns under the names that files give them."""
        known = self.files.read(self._columns_file(name))
        if known is None:
            return df
        return df.withColumnsRenamed({c: kinds[-1][0] for c, kinds in known["columns"].items() if kinds[-1][0] != c})

    def append(self, name: str, df: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Add rows to a table (creating it on first use)."""
        df.write.mode("append").partitionBy(*partition_by).parquet(self.path(name))

    def overwrite_partitions(
        self, name: str, df: DataFrame, partition_by: str, sort_by: Sequence[str] = (), clustered: bool = False
    ) -> None:
        """Replace only the partitions present in ``df``; other partitions stay untouched.

        Rows are brought together by the partition column, so a task writes
        few files, and a large day is split over several tasks rather than
        gathered into one.  Callers that already clustered the rows, or
        write a single partition value that every task should write in
        parallel, pass ``clustered``.  Safe even
        when ``df`` reads the same table: rows are staged and the touched
        partitions are swapped in at job commit.
        """
        if not clustered:
            # Unlike a range partitioning, this doesn't compute the rows once more to sample them.
            df = df.hint("rebalance", partition_by)
        laid_out = df.sortWithinPartitions(partition_by, *sort_by)
        (
            self._as_stored(name, laid_out)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(partition_by)
            .parquet(self.path(name))
        )

    def largest(self, name: str, column: str) -> int:
        """Largest value of an id column, 0 for a missing or empty table (one scalar to the driver)."""
        table = self.read(name)
        if table is None:
            return 0
        top = table.agg(F.max(column)).first()[0]
        return int(top) if top is not None else 0
