"""Identity resolution for customer accounts that share contact details."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, length, when

from smeltery.functions.text import ascii_folded, digits
from smeltery.operators.graph import component_roots
from smeltery.operators.joins import lookup
from smeltery.plans.silver.layer import open_silver

# Shorter numbers are placeholders or extensions, which would link unrelated accounts.
MIN_PHONE_DIGITS = 7


def cluster_accounts(customers: DataFrame) -> DataFrame:
    """Group customers into connected components by shared phone number or email.

    Returns each customer ID with its cluster ID (the component's minimum ID) and cluster size. Accounts
    link only to the minimum ID for each contact, so one shared by n accounts creates n edges, not n squared.
    """
    accounts = customers.filter("customer_id IS NOT NULL")
    phone = digits("phone")
    email = ascii_folded("email")
    match_keys = array(
        when(length(phone) >= MIN_PHONE_DIGITS, phone),
        when(col("email").contains("@"), email),
    )
    contacts = accounts.select(
        "customer_id", explode(match_keys).alias("contact")
    ).filter("contact IS NOT NULL")
    contact_stats = contacts.groupBy("contact").agg(
        F.min("customer_id").alias("target"), count("*").alias("holders")
    )
    edges = lookup(contacts, contact_stats.filter("holders > 1"), "contact").selectExpr(
        "customer_id AS source", "target"
    )

    roots = component_roots(edges).toDF("customer_id", "cluster_id")
    cluster_sizes = roots.groupBy("cluster_id").agg(
        (count("*") + 1).alias("cluster_size")
    )
    members = lookup(accounts.select("customer_id").distinct(), roots, "customer_id")
    clustered = members.withColumn("cluster_id", coalesce("cluster_id", "customer_id"))
    return lookup(clustered, cluster_sizes, "cluster_id").fillna({"cluster_size": 1})


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find households and duplicate accounts: customers linked directly or transitively by phone or email."""
    return cluster_accounts(open_silver(spark, data_dir).dimension("customers"))
