"""Tables kept current from change records that come late, repeated and out of order.

Every batch of records is published under its id, as it came, so a batch that is merged again
replaces itself and a stopped run goes on with the next one.  A record counts by its version, not by its
time of arrival: readers take each key's row of the highest version.  Every few batches are
compacted into one table of such rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrine.sources.schemas import ORDER_HEADERS
from vitrine.sources.store import TableStore

COMPACT_EVERY = 8
VERSIONED_ORDERS = T.StructType([*ORDER_HEADERS.fields, T.StructField("version", T.IntegerType())])


class LatestRows:
    """Table ``name`` with one row per ``key``, that of the highest ``version``."""

    def __init__(self, store: TableStore, name: str, schema: T.StructType, key: str):
        self.store, self.name, self.schema, self.key = store, name, schema, key

    def _latest(self, rows: DataFrame) -> DataFrame:
        others = [c for c in self.schema.names if c not in (self.key, "version")]
        latest = rows.groupBy(self.key).agg(F.max(F.struct("version", *others)).alias("row"))
        return latest.select(self.key, "row.*").select(*self.schema.names)

    def read(self) -> DataFrame:
        """The table after all merged batches; empty before the first one."""
        later = self.store.read_all(f"{self.name}/changes", self.schema, after=self.store.version(f"{self.name}/compacted"))
        return self._latest(self.store.read(f"{self.name}/compacted", self.schema).unionByName(later))

    def merge(self, batch: DataFrame, batch_id: int) -> None:
        """Add unknown keys and replace rows by those of a higher version; any other record changes nothing.

        Batches have ascending ids.  One that comes again, even after a compaction, changes nothing either.
        """
        version = f"{batch_id:012d}"
        changes, compacted = f"{self.name}/changes", f"{self.name}/compacted"
        self.store.write(changes, batch.select(*self.schema.names), version=version)
        if len(self.store.paths(changes, after=self.store.version(compacted))) >= COMPACT_EVERY:
            self.store.write(compacted, self.read(), version=self.store.version(changes))


def order_table(store: TableStore) -> LatestRows:
    """The orders table, with the eight columns of raw orders and ``version``."""
    return LatestRows(store, "current_orders", VERSIONED_ORDERS, "order_id")
