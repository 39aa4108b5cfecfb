"""Connected components of large graphs, and groups of CRM accounts that share
billing subscriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mrrkit.session import cut_lineage


def _stars(edges: DataFrame) -> DataFrame:
    """One contraction round over distinct edges (a, b).

    First every node links its larger neighbours to its smallest neighbour,
    then every node links its smaller neighbours, and itself, to the smallest
    of them. Both steps keep the components and shorten the paths in them."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("k")).agg(F.min("b").alias("m")).select("k", F.least("k", "m").alias("m"))
    large = (both.filter(F.col("b") > F.col("a")).join(least, F.col("a") == F.col("k"))
             .select(F.col("b").alias("a"), F.col("m").alias("b"))
             .filter(F.col("a") != F.col("b")).distinct())
    down = large.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = down.groupBy(F.col("a").alias("k")).agg(F.min("b").alias("m"))
    small = down.join(least, F.col("a") == F.col("k")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return (small.filter(F.col("a") != F.col("b"))
            .unionByName(least.select(F.col("k").alias("a"), F.col("m").alias("b"))).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """Component of every node that has a link: (node, component).

    ``edges`` holds links in its first two columns, of one orderable type;
    NULL ends and self links are ignored. A component is named by its smallest
    node. Rounds repeat until the links no longer change; their number grows
    with the logarithm of the longest path, whatever the order of the nodes.
    Each round's links are checkpointed, and only a count and a checksum reach
    the driver.
    """
    a, b = edges.columns[:2]
    links = (edges.select(F.col(a).alias("a"), F.col(b).alias("b"))
             .filter(F.col("a") != F.col("b")).distinct())
    # The first round reads the links more than once.
    links = cut_lineage(links)
    seen = None
    while True:
        links = cut_lineage(_stars(links))
        now = tuple(links.agg(F.count(F.lit(1)),
                              F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == seen:
            break
        seen = now
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def account_subscription_edges(links: DataFrame, contracts: DataFrame) -> DataFrame:
    """Distinct (account, subscription) edges from CRM links and contracts."""
    a = links.select("account_id", "subscription_id")
    b = contracts.select("account_id", "subscription_id")
    return (a.unionByName(b)
            .filter(F.col("account_id").isNotNull() & F.col("subscription_id").isNotNull())
            .distinct())


def linked_account_groups(accounts: DataFrame, links: DataFrame, contracts: DataFrame) -> DataFrame:
    """Accounts that share billing subscriptions, directly or through chains.

    One row per account; ``group_id`` is the smallest account id of its group.
    Accounts of one subscription are linked to the smallest of them, so a
    subscription adds no more links than it has accounts.
    """
    edges = account_subscription_edges(links, contracts)
    nodes = (accounts.select("account_id").unionByName(edges.select("account_id"))
             .filter(F.col("account_id").isNotNull()).distinct())
    smallest = edges.groupBy("subscription_id").agg(F.min("account_id").alias("first_account"))
    pairs = edges.join(smallest, "subscription_id").select("account_id", "first_account")
    groups = connected_components(pairs)
    labels = (nodes.join(groups, F.col("account_id") == F.col("node"), "left")
              .select("account_id", F.coalesce("component", "account_id").alias("group_id")))
    sizes = labels.groupBy(F.col("group_id").alias("g")).agg(F.count(F.lit(1)).alias("group_size"))
    return (labels.join(sizes, F.col("group_id") == F.col("g"))
            .select("account_id", "group_id", "group_size"))
