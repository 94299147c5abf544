"""The bundle of typed marketplace tables that every report reads."""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from vitrine.sources.schemas import RAW_TABLES
from vitrine.sources.store import TableStore


class SchemaMismatch(TypeError):
    """A stored column does not have the declared type."""


@dataclass(frozen=True)
class Tables:
    """Lazy DataFrames of the ten raw tables, under the names reports use."""

    orders: DataFrame
    customers: DataFrame
    items: DataFrame
    payments: DataFrame
    reviews: DataFrame
    products: DataFrame
    sellers: DataFrame
    geolocation: DataFrame
    zip_ranges: DataFrame
    category_names: DataFrame
    # The per-prefix lookup, once a job has stored it; reports build it when absent.
    locations: DataFrame | None = None
    # Joins that several reports share, once a job has stored them; each report makes its own when absent.
    customer_orders: DataFrame | None = None
    order_routes: DataFrame | None = None

    def with_locations(self, locations: DataFrame) -> "Tables":
        return replace(self, locations=locations)

    @property
    def spark(self) -> SparkSession:
        return self.orders.sparkSession


_FIELD_OF = {
    "order_headers": "orders",
    "customers": "customers",
    "order_items": "items",
    "order_payments": "payments",
    "order_reviews": "reviews",
    "products": "products",
    "sellers": "sellers",
    "geolocation": "geolocation",
    "zip_ranges": "zip_ranges",
    "category_names": "category_names",
}


def _same_type(stored: T.DataType, declared: T.DataType) -> bool:
    # Parquet written without zone info reads back as TIMESTAMP_NTZ; a zoned
    # timestamp is a different type and is rejected like any other mismatch.
    return stored == declared


def check_schema(stored: T.StructType, declared: T.StructType, table: str) -> None:
    """Raise SchemaMismatch unless every declared column is stored with its declared type."""
    found = {f.name: f.dataType for f in stored.fields}
    for field in declared.fields:
        if field.name not in found:
            raise SchemaMismatch(f"{table}: column {field.name} is missing")
        if not _same_type(found[field.name], field.dataType):
            raise SchemaMismatch(
                f"{table}: column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, validate: bool = False) -> DataFrame:
    """Scan one raw table with its declared schema.

    With ``validate`` the file footer schema is compared first, so a column of
    the wrong type fails fast instead of at the first task that decodes it.
    """
    declared = RAW_TABLES[name]
    path = table_path(root, name)
    if validate:
        check_schema(spark.read.parquet(path).schema, declared, name)
    return spark.read.schema(declared).parquet(path)


def load_tables(spark: SparkSession, root: str, validate: bool = False) -> Tables:
    """Declare and scan the typed tables under ``root``.

    They are files named ``<root>/<name>.parquet``, or the tables that a setup
    job has stored there (see :class:`~vitrine.sources.store.TableStore`).
    Stored tables bring their locations lookup along, if it is newer than the
    samples and ranges that it is made from.
    """
    store = TableStore(spark, root)
    if store.path("order_headers") is None:
        return tables_from_frames({name: read_table(spark, root, name, validate) for name in RAW_TABLES})
    tables = tables_from_frames({name: store.read(name, RAW_TABLES[name]) for name in RAW_TABLES})
    made = store.version("locations")
    if made and made > max(store.version(name) or "" for name in ("geolocation", "zip_ranges")):
        return tables.with_locations(store.read("locations"))
    return tables


def tables_from_frames(frames: dict[str, DataFrame]) -> Tables:
    """Build the bundle from DataFrames keyed by their on-disk table names."""
    return Tables(**{_FIELD_OF[name]: df for name, df in frames.items()})
