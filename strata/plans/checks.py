"""Data-quality checks run before reports: references, repeats and stored counters.

Counts are aggregated by key before any join, so a key that repeats a lot
(one subscriber line, one track) is collapsed map-side first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata import codes
from strata.tables import TableSet

# Foreign keys checked before reports run: (child table, column, parent table, column).
RELATIONS = (
    ("subscription_messages", "subscription_id", "subscriptions", "id"),
    ("subscriptions", "service_id", "message_services", "id"),
    ("subscriptions", "campaign_id", "campaigns", "id"),
    ("subscriptions", "postback_id", "postbacks", "id"),
    ("page_hits", "campaign_id", "campaigns", "id"),
    ("campaigns", "postback_id", "postbacks", "id"),
    ("subscription_page_hit", "page_hit_id", "page_hits", "id"),
    ("postback_history", "subscription_id", "subscriptions", "id"),
    ("api_matches_raw", "track_id", "api_tracks", "id"),
)


def orphan_counts(child: DataFrame, column: str, parent: DataFrame, parent_key: str, name: str) -> DataFrame:
    """One row: ``relation, checked, orphans`` for non-null ``child.column`` values."""
    per_value = (child.where(F.col(column).isNotNull())
                 .groupBy(F.col(column).alias("_k")).agg(F.count(F.lit(1)).alias("_n")))
    parents = parent.select(F.col(parent_key).alias("_k")).distinct().withColumn("_found", F.lit(True))
    joined = per_value.join(parents, "_k", "left")
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("checked"),
        F.coalesce(F.sum(F.when(F.col("_found").isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("orphans"),
    ).select(F.lit(name).alias("relation"), "checked", "orphans")


def referential_check(t: TableSet, relations: Sequence[tuple[str, str, str, str]] = RELATIONS) -> DataFrame:
    """Checked and orphan row counts per ``child.column->parent.column`` relation."""
    parts = [orphan_counts(t[c], cc, t[p], pc, f"{c}.{cc}->{p}.{pc}") for c, cc, p, pc in relations]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def repeated_row_counts(frames: Mapping[str, DataFrame]) -> DataFrame:
    """Rows and distinct rows (NULLs equal) of each table, from one grouped pass per table.

    Grouping by every column counts each distinct row's copies (combined
    map-side); the number of groups is the distinct count and the sum of
    their counts the row count.
    """
    parts = []
    for name, df in frames.items():
        copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(copies.agg(F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows"),
                                F.count(F.lit(1)).alias("distinct_rows"))
                     .select(F.lit(name).alias("table_name"), "rows", "distinct_rows"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def lifetime_revenue_check(t: TableSet) -> DataFrame:
    """Stored lifetime revenue against the sum of successful billing charges, each message id once."""
    charges = (t.subscription_messages
               .where((F.col("type") == codes.BILLING) & (F.col("status") == codes.SUCCESSFUL))
               .groupBy("subscription_id", "id").agg(F.max("cost").alias("cost"))
               .groupBy("subscription_id").agg(F.sum("cost").alias("billed")))
    subs = t.subscriptions.select("id", "service_id", "lifetime_revenue")
    out = subs.join(charges.withColumnRenamed("subscription_id", "id"), "id", "left")
    billed = F.coalesce(F.col("billed"), F.lit(0)).cast("decimal(38,2)")
    return out.select("id", "service_id", "lifetime_revenue", billed.alias("billed_revenue"),
                      (F.col("lifetime_revenue") - billed).cast("decimal(38,2)").alias("difference"))


def postbacks_sent_check(t: TableSet) -> DataFrame:
    """Stored postbacks-sent counter against sent and declined rows of the postback history."""
    hist = (t.postback_history.groupBy("subscription_id")
            .agg(F.count(F.when(F.col("skimmed") == codes.POSTBACK_SENT, 1)).alias("sent"),
                 F.count(F.when(F.col("skimmed") == codes.POSTBACK_DECLINED, 1)).alias("declined")))
    out = t.subscriptions.select("id", "postbacks_sent").join(
        hist.withColumnRenamed("subscription_id", "id"), "id", "left")
    sent = F.coalesce(F.col("sent"), F.lit(0))
    return out.select("id", "postbacks_sent", sent.alias("history_sent"),
                      F.coalesce(F.col("declined"), F.lit(0)).alias("history_declined"),
                      (F.col("postbacks_sent") - sent).cast("bigint").alias("difference"))
