"""Connected components by least labels, for graphs with hubs and long chains alike.

Every round, a node takes the least label among its neighbours, and then the label
of the node that its label names, which halves the way that is left. Both joins read
checkpointed tables, so adaptive execution can split the rows of a hub or of a giant
component over several tasks. Labels only ever fall, so the rounds come to an end: once
no neighbour has a lesser label, all nodes of a component share one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtrail.session import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """The component of every node of an edge list.

    The first two columns of ``edges`` are the ends of each edge, of one orderable
    type; direction, loops and repeats don't matter, and edges with a null end are
    left out. Returns node and component, the least node that it is linked with.
    """
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns[:2]
    edges = edges.select(F.col(a).alias("node"), F.col(b).alias("other")).dropna()
    edges = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other"))).distinct().checkpoint()
    labels = edges.groupBy("node").agg(F.min("other").alias("near"))
    labels = labels.select("node", F.least("node", "near").alias("component")).checkpoint()
    while True:
        heard = edges.join(labels.withColumnRenamed("node", "other"), "other").select("node", "component")
        old = F.col("component").alias("old")
        nearer = (
            labels.select("*", old).unionByName(heard, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("component").alias("via"), F.min("old").alias("old"))
            .checkpoint()
        )
        if nearer.filter("via < old").isEmpty():
            return labels
        jump = nearer.select(F.col("node").alias("via"), F.col("via").alias("component"))
        labels = nearer.join(jump, "via").select("node", "component").checkpoint()


def token_links(accounts: DataFrame, properties: DataFrame) -> DataFrame:
    """Account-property links that join all accounts and properties of each trace token.

    ``accounts`` has traceToken and accountId, ``properties`` traceToken and spid. Every
    account is linked with the token's least property and every property with its least
    account, so a busy token gives a link for each of them instead of one for each pair.
    """
    checkpoint_root(accounts.sparkSession)
    accounts, properties = accounts.distinct(), properties.distinct()
    least_account = accounts.groupBy("traceToken").agg(F.min("accountId").alias("accountId")).checkpoint()
    least_property = properties.groupBy("traceToken").agg(F.min("spid").alias("spid")).checkpoint()
    return (
        accounts.join(least_property, "traceToken").select("accountId", "spid")
        .unionByName(properties.join(least_account, "traceToken").select("accountId", "spid"))
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Groups of accounts and properties that are linked, directly or through others.

    ``links`` has accountId and spid. Returns node_type, node_id, group_id (least
    property of the group) and group_size.
    """
    account = F.concat(F.lit("a"), "accountId")
    of_property = F.concat(F.lit("p"), "spid")
    found = components(links.select(account.alias("a"), of_property.alias("b")))
    groups = found.groupBy("component").agg(
        F.min(F.when(F.col("node").startswith("p"), F.substr("node", F.lit(2)))).alias("group_id"),
        F.count(F.lit(1)).alias("group_size"),
    ).checkpoint()
    return found.join(groups, "component").select(
        F.when(F.col("node").startswith("p"), "property").otherwise("account").alias("node_type"),
        F.substr("node", F.lit(2)).alias("node_id"),
        "group_id",
        "group_size",
    )
