"""Identity resolution for customer accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from orderlake.functions.text import clean_email
from orderlake.operators.components import connected_components
from orderlake.operators.lookup import join_lookup


def resolve_customer_identities(raw_customers: DataFrame) -> DataFrame:
    """Group customer ids that have ever shared an email address, directly or transitively.

    Each id is assigned its group's smallest id and size. Values without an ``@`` are placeholders
    and create no edges. Customers sharing an address are linked to the smallest id among them rather
    than pairwise, so the edge count stays linear even for an address shared by millions.
    """
    customer_emails = raw_customers.filter(col("email").contains("@")).select(
        "customer_id", clean_email("email").alias("email")
    )
    shared_emails = (
        customer_emails.groupBy("email")
        .agg(
            F.min("customer_id").alias("first_user"),
            F.max("customer_id").alias("last_user"),
        )
        .filter(col("first_user") < col("last_user"))
    )
    edges = (
        join_lookup(customer_emails, shared_emails, "email", "inner")
        .select("customer_id", "first_user")
        .distinct()
    )

    members = connected_components(edges).withColumnRenamed("node", "customer_id")
    groups = members.groupBy("component").agg(
        F.min("customer_id").alias("group_id"), count("*").alias("group_size")
    )
    customers = raw_customers.select("customer_id").distinct()
    return customers.join(
        join_lookup(members, groups, "component"), "customer_id", "left"
    ).select(
        "customer_id",
        coalesce("group_id", "customer_id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
