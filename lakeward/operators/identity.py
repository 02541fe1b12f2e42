"""Duplicate-customer clusters: connected components over shared e-mails.

Every customer with an e-mail that others use too is linked to the smallest
customer of that e-mail, so an e-mail shared by a huge number of customers
gives one link each, and no pairs of customers are materialised.  Customers
who share no e-mail drop out before the search.

``golden_ids`` maps every customer to the smallest id of the same person, and
``golden_customers`` merges the rows of each person into the best record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeward.functions.columns import trim_spaces
from lakeward.functions.dates import day_or_null
from lakeward.operators.cleanse import DELIVERY_ORDER
from lakeward.operators.components import connected_components
from lakeward.operators.rules import EMAIL_PATTERN


def usable_email(c: str = "email"):
    """Trimmed, lower-cased e-mail when it matches the address pattern, else NULL."""
    e = F.lower(trim_spaces(c))
    return F.when(e.rlike(EMAIL_PATTERN), e)


def email_edges(customers: DataFrame, key: str = "customer_id", email: str = "email") -> DataFrame:
    return (
        customers.where(F.col(key).isNotNull())
        .select(F.col(key).alias("node"), usable_email(email).alias("email"))
        .where(F.col("email").isNotNull())
        .distinct()
    )


def shared_email_links(edges: DataFrame) -> DataFrame:
    """``(node, first)``: each customer of a shared e-mail with the smallest one using it."""
    shared = edges.groupBy("email").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first != last")
    return edges.join(shared, "email").select("node", "first")


def duplicate_clusters(customers: DataFrame, key: str = "customer_id", email: str = "email") -> DataFrame:
    """One row per customer in a cluster of two or more ids sharing e-mails (by chains)."""
    labels = connected_components(shared_email_links(email_edges(customers, key, email)), "node", "first")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).cast("bigint").alias("cluster_size"))
    return labels.join(sizes, "component").select(F.col("node").alias(key), F.col("component").alias("cluster_id"), "cluster_size")


GOLDEN_FIELDS = ("first_name", "last_name", "email", "phone", "country")


def golden_ids(customers: DataFrame, clusters: DataFrame, key: str = "customer_id") -> DataFrame:
    """``(key, golden_id)`` for every customer: the smallest id of its cluster, or its own."""
    return customers.select(key).join(clusters.select(key, "cluster_id"), key, "left").select(key, F.coalesce("cluster_id", key).alias("golden_id"))


def golden_customers(customers: DataFrame, orders: DataFrame, ids: DataFrame, key: str = "customer_id") -> DataFrame:
    """One row per person of ``ids``: member count, the best value of each field, and all members' orders.

    ``customers`` holds one cleansed row per id.  Each field is chosen on its
    own: the value of the latest valid ``created_date``, then of the latest
    delivery, among the rows where it is neither NULL nor empty.  An e-mail must
    also be a valid address.  Orders are counted per id before they are joined.
    """
    latest = F.struct(day_or_null("created_date").alias("day"), *DELIVERY_ORDER)
    usable = {c: F.length(c) > 0 for c in GOLDEN_FIELDS} | {"email": F.col("email").rlike(EMAIL_PATTERN)}
    # Rows whose order is NULL are passed over.
    best = [F.max_by(c, F.when(usable[c], latest)).alias(c) for c in GOLDEN_FIELDS]
    counts = orders.groupBy(key).agg(F.count(F.lit(1)).alias("orders"))
    return (
        customers.join(ids, key)
        .join(counts, key, "left")
        .groupBy("golden_id")
        .agg(F.count(F.lit(1)).alias("member_count"), *best, F.coalesce(F.sum("orders"), F.lit(0)).alias("order_count"))
    )
