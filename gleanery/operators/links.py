"""Record linkage: group catalogue records by work and resolve parent-child hierarchies.

The feed_id of a record's latest delivery is unique to the record, so it is used as the node ID.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gleanery.functions.text import ascii_lower
from gleanery.operators.graphs import connected_components, find_roots
from gleanery.operators.skew import lookup_join
from gleanery.operators.versions import live_dublin_core
from gleanery.schema import ITEM_KEY
from gleanery.workspace import checkpoint


def extract_work_keys(identifiers: Column) -> Column:
    """Extract the ISBNs and DOIs from a payload's identifiers, lowercased and without hyphens."""
    keys = F.transform(
        identifiers, lambda value: F.replace(ascii_lower(value), F.lit("-"))
    )
    return F.array_distinct(
        F.filter(keys, lambda key: key.rlike(r"(?s)\A(urn:isbn|doi):."))
    )


def group_works(feed: DataFrame) -> DataFrame:
    """Return each live Dublin Core record with its group's minimum item key and size.

    Records that share a work key are grouped transitively. Each is linked only to one
    representative record per key, so a key's edge count is linear in its record count.
    """
    records = checkpoint(
        live_dublin_core(feed, ["identifier"]).select(
            *ITEM_KEY,
            F.col("feed_id").alias("node"),
            extract_work_keys(F.col("dc.identifier")).alias("keys"),
        )
    )
    node_keys = records.select(F.col("node").alias("a"), F.explode("keys").alias("key"))
    key_stats = node_keys.groupBy("key").agg(
        F.min("a").alias("b"), F.count("*").alias("records")
    )
    edges = lookup_join(node_keys, key_stats.filter("records > 1"), ["key"]).filter(
        "a != b"
    )
    members = checkpoint(
        records.join(connected_components(edges), "node", "left").select(
            *ITEM_KEY, F.coalesce("component", "node").alias("component")
        )
    )
    groups = members.groupBy("component").agg(
        F.min(F.struct(*ITEM_KEY)).alias("least"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["component"]).select(
        *ITEM_KEY,
        F.col("least.repo").alias("work_repo"),
        F.col("least.identifier").alias("work_identifier"),
        "group_size",
    )


def resolve_parents(feed: DataFrame) -> DataFrame:
    """Return each live Dublin Core record with its parent, root ancestor and depth.

    The parent is the first relation value that identifies another live Dublin Core record in the
    same repository. Root and depth are null if the parent links lead to a cycle.
    """
    records = checkpoint(
        live_dublin_core(feed, ["relation"]).select(
            *ITEM_KEY, F.col("feed_id").alias("node"), "dc.relation"
        )
    )
    nodes = records.drop("relation")
    relations = records.select(
        "repo", "node", F.posexplode("relation").alias("choice", "parent_identifier")
    )
    candidates = lookup_join(
        relations,
        nodes.toDF("repo", "parent_identifier", "parent"),
        ["repo", "parent_identifier"],
    ).filter(F.col("parent") != F.col("node"))
    parents = candidates.groupBy("node").agg(
        *(
            F.min_by(name, "choice").alias(name)
            for name in ("parent", "parent_identifier")
        )
    )
    links = checkpoint(nodes.join(parents, "node", "left"))
    hierarchy = links.join(find_roots(links, locality="repo"), "node")
    root_identifiers = nodes.selectExpr("node AS root", "identifier AS root_identifier")
    return lookup_join(hierarchy, root_identifiers, ["root"], "left").select(
        *ITEM_KEY, "parent_identifier", "root_identifier", F.col("depth").cast("int")
    )
