"""Transitive membership resolution for nested groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from smeltery.operators.graph import shortest_paths
from smeltery.operators.joins import many_to_many_join, lookup, matching, anti_join
from smeltery.sources.raw import read_raw
from smeltery.sources.scratch import materialize_measured


def memberships(direct_memberships: DataFrame) -> DataFrame:
    """Return each ``member_name`` with every other ``group_name`` it belongs to and the minimum number of ``hops``.

    Only group-to-group edges are traversed iteratively. Accounts, which are far more numerous, are joined once.
    """
    nested_groups = matching(
        direct_memberships, get_group_names(direct_memberships), "member_name"
    )
    ancestors = shortest_paths(
        nested_groups.selectExpr("member_name AS source", "group_name AS target")
    )
    inherited_memberships = many_to_many_join(
        direct_memberships,
        ancestors.withColumnRenamed("source", "group_name"),
        "group_name",
    )
    paths = direct_memberships.selectExpr(
        "member_name", "group_name", "1 AS hops"
    ).union(inherited_memberships.selectExpr("member_name", "target", "hops + 1"))
    non_self_paths = paths.filter("member_name != group_name")
    return non_self_paths.groupBy("member_name", "group_name").agg(
        F.min("hops").alias("hops")
    )


def build_membership_history(periods: DataFrame) -> DataFrame:
    """Return direct and indirect memberships with ``valid_from`` and an exclusive ``valid_to`` (null if active).

    An indirect membership is valid only while every edge on its path is. Periods for the same pair may overlap.
    """
    is_valid = "member_name != group_name AND (valid_from < valid_to) IS NOT FALSE"
    frontier, metrics = materialize_measured(
        periods.filter(is_valid).distinct(), rows=count("*")
    )
    edges = frontier.selectExpr(
        "member_name AS group_name",
        "group_name AS above",
        "valid_from AS since",
        "valid_to AS until",
    )
    closure = frontier
    while metrics["rows"]:
        paths = many_to_many_join(frontier, edges, "group_name").selectExpr(
            "member_name",
            "above AS group_name",
            "greatest(valid_from, since) AS valid_from",
            "least(valid_to, until) AS valid_to",
        )
        frontier, metrics = materialize_measured(
            paths.filter(is_valid).subtract(closure), rows=count("*")
        )
        closure = closure.union(frontier)
    return closure


def resolve_principal_groups(
    direct_memberships: DataFrame, principal: str
) -> frozenset[str]:
    """Return all groups that a user or service belongs to, in the form the access policies expect."""
    principal_memberships = memberships(direct_memberships).filter(
        col("member_name") == principal
    )
    return frozenset(row.group_name for row in principal_memberships.collect())


def get_accounts(direct_memberships: DataFrame) -> DataFrame:
    """Return the ``member_name`` of every user and service, that is, every member that is not a group."""
    return anti_join(
        direct_memberships.select("member_name").distinct(),
        get_group_names(direct_memberships),
        "member_name",
    )


def get_group_names(direct_memberships: DataFrame) -> DataFrame:
    """Return the distinct group names, aliased as ``member_name``."""
    return direct_memberships.selectExpr("group_name AS member_name").distinct()


def effective_group_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct and indirect members of every group. ``is_group`` flags members that are groups."""
    direct_memberships = read_raw(spark, data_dir, "group_members")
    flagged_df = lookup(
        memberships(direct_memberships),
        get_group_names(direct_memberships).withColumn("is_group", lit(True)),
        "member_name",
    )
    return flagged_df.fillna({"is_group": False})
