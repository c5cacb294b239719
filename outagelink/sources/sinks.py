"""Writers: versioned Parquet tables, JDBC tables and lineage cuts.

Parquet tables cannot be updated in place, and a table must never be
overwritten while a plan is still reading it (a refresh reads the account table
and writes it again).  A table is therefore a folder of committed versions,
``<root>/<name>/v=<n>``.  ``overwrite`` writes a new version; ``append`` adds
files to the current version without rewriting its rows; readers always see
the newest version whose write committed (it has a ``_SUCCESS`` marker).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import ensure_checkpoint_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it to the checkpoint folder (eagerly).

    Later plans read the written rows, so nondeterministic steps are evaluated
    once and an executor loss does not recompute the upstream stages."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_session(cls, spark: SparkSession, run_name: str | None = None) -> "TableStore":
        """The tables under ``outagelink.warehouse``, which later runs find again.

        Without that setting, a store of its own for this run under the checkpoint
        folder, named after ``run_name``."""
        root = spark.conf.get("outagelink.warehouse", None)
        if not root:
            root = f"{ensure_checkpoint_dir(spark)}/tables/{run_name or 'run'}-{uuid.uuid4().hex[:12]}"
        return cls(spark, root)

    # -- file system helpers (driver-side metadata only) --------------------
    def _path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return fs, p

    def _versions(self, name: str) -> list[int]:
        fs, p = self._path(f"{self.root}/{name}")
        if not fs.exists(p):
            return []
        out = []
        jvm = self.spark.sparkContext._jvm
        for st in fs.listStatus(p):
            child = st.getPath()
            label = child.getName()
            if label.startswith("v=") and label[2:].isdigit():
                if fs.exists(jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS")):
                    out.append(int(label[2:]))
        return sorted(out)

    def location(self, name: str) -> str | None:
        """Folder of the newest committed version of ``name``, or None."""
        versions = self._versions(name)
        if not versions:
            return None
        return f"{self.root}/{name}/v={versions[-1]:06d}"

    # -- reads and writes ---------------------------------------------------
    def exists(self, name: str) -> bool:
        """True when ``name`` has a committed version."""
        return self.location(name) is not None

    def read(self, name: str) -> DataFrame:
        """The newest committed version of ``name``."""
        where = self.location(name)
        if where is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return self.spark.read.parquet(where)

    def overwrite(self, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
        """Write ``df`` as the new version of table ``name`` and return it as read back.

        With ``partition_by`` the table is written in one folder per value of that
        string column, so filters on it skip whole folders; it is read back with
        the written schema (no type inference from folder names) and column order."""
        versions = self._versions(name)
        nxt = (versions[-1] + 1) if versions else 1
        where = f"{self.root}/{name}/v={nxt:06d}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(where)
        if partition_by:
            return self.spark.read.schema(df.schema).parquet(where).select(*df.columns)
        return self.spark.read.parquet(where)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Add the rows of ``df`` to the current version of ``name`` (creating it if
        absent); existing files are left untouched."""
        where = self.location(name)
        if where is None:
            return self.overwrite(df, name)
        df.write.mode("append").parquet(where)
        return self.spark.read.parquet(where)


def write_seeds(store: TableStore, seeds: DataFrame, by_city: bool = False) -> DataFrame:
    """Replace the seed table with ``seeds`` (a new version); returns it as read back.

    With ``by_city`` the table gains a ``city_key`` column and one folder per city
    key, so later runs over a few cities read only their files.  Spark sizes the
    writing tasks by what each city holds, and a large city gets several."""
    if not by_city:
        return store.overwrite(seeds, "seeds")
    from ..functions.keys import city_key

    return store.overwrite(seeds.withColumn("city_key", city_key("city")).hint("rebalance", "city_key"), "seeds", partition_by="city_key")


def write_accounts(store: TableStore, accounts: DataFrame, mode: str = "overwrite") -> DataFrame:
    """Write the account table.  ``overwrite`` replaces it (a rebuild);
    ``append`` adds rows numbered from 1 after the current largest id, leaving
    the existing rows untouched.  Returns the table as read back."""
    if mode == "overwrite":
        return store.overwrite(accounts, "accounts")
    if mode != "append":
        raise ValueError(f"unknown mode {mode!r}")
    from ..operators.accounts import shift_account_ids

    if not store.exists("accounts"):
        return store.overwrite(accounts, "accounts")
    return store.append(shift_account_ids(accounts, store.read("accounts")), "accounts")


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "overwrite", **options: str) -> None:
    """Write to a database table.  ``overwrite`` empties the table and keeps its
    definition (``truncate``), as the seed and account tables are re-filled."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    writer.options(**options).mode(mode).save()
