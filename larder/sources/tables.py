"""Readers for the delivered order tables stored as one Parquet file each.

A folder holds ``aisles``, ``departments``, ``products``, ``order_headers``,
``order_products__prior`` and ``order_products__train`` as ``<name>.parquet``,
and for questions of money and time ``checkouts`` and ``product_prices``.
Reads are lazy; each job selects only the columns it uses, so the scans carry
a pruned ``ReadSchema`` and any pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "aisles",
    "departments",
    "products",
    "order_headers",
    "order_products__prior",
    "order_products__train",
)

# Tables that only the jobs on money and time read.
SALES_TABLES = ("checkouts", "product_prices")

# Column types of the delivered tables; reading with a declared schema skips
# schema inference from file footers.
SCHEMAS = {
    "aisles": "aisle_id bigint, aisle string",
    "departments": "department_id bigint, department string",
    "products": "product_id bigint, product_name string, aisle_id bigint, department_id bigint",
    "order_headers": (
        "order_id bigint, user_id bigint, eval_set string, order_number int, order_dow smallint, "
        "order_hour_of_day smallint, days_since_prior_order string, delivered_at timestamp_ntz"
    ),
    "order_products__prior": (
        "order_id bigint, product_id bigint, add_to_cart_order int, reordered smallint, delivered_at timestamp_ntz"
    ),
    "order_products__train": (
        "order_id bigint, product_id bigint, add_to_cart_order int, reordered smallint, delivered_at timestamp_ntz"
    ),
    "checkouts": "order_id bigint, user_id bigint, placed_at timestamp_ntz",
    "product_prices": "price_id bigint, product_id bigint, valid_from timestamp_ntz, price_cents bigint",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(folder, name))


def footer_rows(path: str) -> int | None:
    """Row count of a Parquet file from its footer (no data read); None if unknown."""
    try:
        import pyarrow.fs as pafs
        import pyarrow.parquet as pq

        if path.startswith("file:"):
            path = path[len("file:") :]
        if "://" in path:
            fs, inner = pafs.FileSystem.from_uri(path)
        else:
            fs, inner = pafs.LocalFileSystem(), path
        info = fs.get_file_info(inner)
        if info.type != pafs.FileType.File:
            return None
        with fs.open_input_file(inner) as f:
            return pq.ParquetFile(f).metadata.num_rows
    except (OSError, ValueError, ImportError):
        return None


class Deliveries:
    """The delivered tables of one folder, each read on first use."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._frames: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.folder, name)
        return self._frames[name]

    def rows_at_most(self, name: str, bound: int) -> bool:
        """True when the table is proven to hold at most ``bound`` rows (footer count)."""
        rows = footer_rows(table_path(self.folder, name))
        return rows is not None and rows <= bound

    aisles = property(lambda self: self.table("aisles"))
    departments = property(lambda self: self.table("departments"))
    products = property(lambda self: self.table("products"))
    order_headers = property(lambda self: self.table("order_headers"))
    prior = property(lambda self: self.table("order_products__prior"))
    train = property(lambda self: self.table("order_products__train"))

    checkouts = property(lambda self: self.table("checkouts"))
    product_prices = property(lambda self: self.table("product_prices"))

    def lines(self, with_source: bool = False) -> DataFrame:
        """Both line tables stacked (UNION ALL, no shuffle), repeats kept."""
        prior, train = self.prior, self.train
        if with_source:
            prior = prior.withColumn("source", F.lit("prior"))
            train = train.withColumn("source", F.lit("train"))
        return prior.unionByName(train)


def load(spark: SparkSession, folder: str) -> Deliveries:
    return Deliveries(spark, folder)


def archive_name(stem: str, loaded_at: str = "delivered_at") -> F.Column:
    """Archive file name ``<stem>_<yyyyMMdd_HHmmss>.csv`` of a delivery."""
    return F.concat(F.lit(f"{stem}_"), F.date_format(F.col(loaded_at), "yyyyMMdd_HHmmss"), F.lit(".csv"))


def with_archive_name(df: DataFrame, stem: str) -> DataFrame:
    """Stamp rows of a Parquet delivery with the archive name of their file.

    Each distinct ``delivered_at`` of a table is one delivery, picked up when
    it was dropped, so the drop time names its archive file.
    """
    return df.withColumn("_source_file_name", archive_name(stem))
