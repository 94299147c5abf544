"""Written tables that are replaced by publishing new versions, never by deleting files.

A table lives under ``<root>/<name>/``.  Every write goes to a fresh folder;
once the write has finished, an empty marker ``_published/<version>=<folder>``
makes it visible.  Readers take the highest published version, so a rerun
replaces a table, a failed or repeated write leaves at most an unpublished
folder behind, and no job ever removes a path it was given.

The root is the cluster's shared folder unless a caller passes another one, so
that later sessions find the tables again.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder that all sessions of a cluster share: ``spark.checkpoint.dir``, or else the warehouse.

    By default the warehouse is a folder of one machine, which the executors of a cluster cannot see.
    """
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    root = configured or spark.conf.get("spark.sql.warehouse.dir")
    if not configured and not spark.sparkContext.master.startswith("local") and is_local(root):
        raise RuntimeError("spark.checkpoint.dir must name a folder that the whole cluster shares")
    return root.rstrip("/")


def is_local(path: str) -> bool:
    """Whether a path without a scheme, or with that of local files, names a folder of the machine itself."""
    return path.startswith("file:") or ":/" not in path


def written_once(df: DataFrame) -> DataFrame:
    """The rows written to the shared folder and read from there, so that several passes compute them once."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_root(df.sparkSession))
    return df.checkpoint()


def new_version() -> str:
    """A version that sorts after every earlier one written from this clock."""
    return f"{time.time_ns():020d}"


class TableStore:
    """Versioned tables under one root folder (see module docstring)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    @classmethod
    def shared(cls, spark: SparkSession, *parts: str) -> "TableStore":
        return cls(spark, "/".join([shared_root(spark), "vitrine", *parts]))

    def _fs(self, path: str):
        p = self._Path(path)
        return p, p.getFileSystem(self._conf)

    def _markers(self, name: str) -> list[tuple[str, str]]:
        p, fs = self._fs(f"{self.root}/{name}/_published")
        if not fs.exists(p):
            return []
        by_version: dict[str, str] = {}
        for status in fs.listStatus(p):
            version, _, folder = status.getPath().getName().partition("=")
            # A repeated write may publish its version twice; both copies hold the
            # same rows, so one per version is kept.
            by_version[version] = max(folder, by_version.get(version, ""))
        return sorted(by_version.items())

    def version(self, name: str) -> str | None:
        """The highest published version, None if nothing is published."""
        markers = self._markers(name)
        return markers[-1][0] if markers else None

    def path(self, name: str) -> str | None:
        """Data folder of the highest published version, None if nothing is published."""
        markers = self._markers(name)
        return f"{self.root}/{name}/{markers[-1][1]}" if markers else None

    def paths(self, name: str, before: str | None = None, after: str | None = None) -> list[str]:
        """Data folders of all published versions, optionally only those below
        ``before`` and above ``after``.

        Used for tables that grow by appending one version per batch.
        """
        return [
            f"{self.root}/{name}/{folder}"
            for version, folder in self._markers(name)
            if (before is None or version < before) and (after is None or version > after)
        ]

    def write(self, name: str, df: DataFrame, version: str | None = None, fmt: str = "parquet",
              **options) -> str:
        """Write ``df`` to a new folder and publish it as ``version``; returns the data folder.

        A caller that goes on with the rows reads them from this folder: another
        run may publish a newer version meanwhile.
        """
        version = version or new_version()
        folder = f"v{version}-{uuid.uuid4().hex[:12]}"
        path = f"{self.root}/{name}/{folder}"
        df.write.format(fmt).options(**options).save(path)
        marker, fs = self._fs(f"{self.root}/{name}/_published/{version}={folder}")
        fs.create(marker, False).close()
        return path

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` as the table's new content and return the rows as stored."""
        return self.spark.read.parquet(self.write(name, df))

    def read(self, name: str, schema=None) -> DataFrame:
        """The highest published version; without any, an empty table of ``schema``."""
        path = self.path(name)
        if path is None:
            if schema is not None:
                return self.spark.createDataFrame([], schema)
            raise FileNotFoundError(f"table {name} has no published version under {self.root}")
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(path)

    def read_all(self, name: str, schema, before: str | None = None, after: str | None = None) -> DataFrame:
        """Union of the published versions (below ``before``, above ``after`` if given);
        empty with ``schema`` when none."""
        paths = self.paths(name, before, after)
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)
