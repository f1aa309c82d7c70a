"""Declared schemas of the raw tables and a lazy loader for a folder of them.

Reading with a declared schema skips inference and fails fast when an
export changes shape.  Money is ``decimal(18,2)``, rates are
``decimal(9,4)`` in percent, timestamps are zone-less whole seconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Column lists of the raw tables, in file order.
SCHEMAS: dict[str, str] = {
    "message_services": "id bigint, name string, type string, account_id bigint",
    "campaigns": "id bigint, name string, archived int, active int, postback_id bigint, cost decimal(18,2)",
    "postbacks": "id bigint, postback_cost decimal(18,2), lifetime_earnings decimal(18,2)",
    "page_hits": "id bigint, campaign_id bigint, postback_id bigint, created_at timestamp_ntz",
    "subscription_page_hit": "page_hit_id bigint, subscription_id bigint, created_at timestamp_ntz",
    "subscriptions": (
        "id bigint, service_id bigint, campaign_id bigint, postback_id bigint, network_id bigint, "
        "status int, postbacks_sent int, lifetime_revenue decimal(18,2), created_at timestamp_ntz"
    ),
    "postback_history": "id bigint, subscription_id bigint, skimmed int, created_at timestamp_ntz",
    "subscription_status_changes": "id bigint, subscription_id bigint, status_to int, created_at timestamp_ntz",
    "subscription_messages": (
        "id bigint, subscription_id bigint, account_id bigint, type int, status int, retry_count int, "
        "cost decimal(18,2), local_currency_cost decimal(18,2), gbp_cost decimal(18,2), "
        "eur_cost decimal(18,2), created_at timestamp_ntz, sent_at timestamp_ntz"
    ),
    "api_tracks": "id bigint, external_client_id bigint, duration bigint",
    "api_matches_raw": (
        "track_id bigint, station_id bigint, stream_match_time timestamp_ntz, "
        "track_match_time bigint, match_duration bigint"
    ),
    "bank_balance_history": (
        "postingdate date, fdiccert bigint, max_savings_rate decimal(9,4), "
        "newbalance decimal(18,2), fica_wrate decimal(9,4)"
    ),
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "supplier": "s_suppkey bigint, s_name string, s_nationkey int, s_acctbal double",
    "customer": "c_custkey bigint, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string",
    "orders": (
        "o_orderkey bigint, o_custkey bigint, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey bigint, l_partkey bigint, l_suppkey bigint, l_linenumber int, l_quantity double, "
        "l_extendedprice double, l_discount double, l_tax double, l_returnflag string, "
        "l_linestatus string, l_shipdate timestamp_ntz"
    ),
}

RAW_TABLES = (
    "message_services", "campaigns", "postbacks", "page_hits", "subscription_page_hit",
    "subscriptions", "postback_history", "subscription_status_changes", "subscription_messages",
    "api_tracks", "api_matches_raw", "bank_balance_history",
)


def schema(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one raw table from ``folder/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class TableSet:
    """Named access to raw tables, read lazily from a folder or given as frames.

    ``TableSet.load(spark, folder).subscriptions`` reads the table on first
    use; ``TableSet(subscriptions=df, ...)`` wraps frames built elsewhere.
    """

    def __init__(self, spark: SparkSession | None = None, folder: str | None = None, **frames: DataFrame):
        self._spark = spark
        self._folder = folder
        self._frames = dict(frames)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TableSet":
        return cls(spark, folder)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            if self._folder is None or name not in SCHEMAS:
                raise AttributeError(f"no table {name!r}")
            frames[name] = read_table(self._spark, self._folder, name)
        return frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)
