"""Connected components over DataFrames, and the two jobs built on them:
ids that denote one re-registered establishment, and dense commercial zones.

Components are found by alternating star steps: a node's larger neighbours are
linked to its least one, then its smaller neighbours and itself.  Trees flatten
from both sides, so even long chains take a logarithmic number of rounds;
rounds run until the links no longer change, with no cap.  Each round's links
are checkpointed to the cluster's checkpoint folder so the plan does not grow.

Edges are never all pairs of a group: a group of nodes sharing a key is
joined as a star to its least member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regsnap.operators.analytics import coordinate_class


def _least_neighbour(links: DataFrame) -> DataFrame:
    """``links(node, other)`` with the least ``other`` of each node as ``low``."""
    low = links.groupBy("node").agg(F.min("other").alias("low"))
    return links.join(low, "node")


def star_round(links: DataFrame) -> DataFrame:
    """One round over distinct ``links(node, other)`` with ``node > other``."""
    both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    outer = (_least_neighbour(both).where(F.col("other") > F.col("node"))
             .select(F.col("other").alias("node"), F.least("node", "low").alias("other")).distinct())
    inner = _least_neighbour(outer)
    return (inner.select("node", F.col("low").alias("other"))
            .unionByName(inner.where(F.col("other") > F.col("low"))
                         .select(F.col("other").alias("node"), F.col("low").alias("other")))
            .distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``nodes(node)`` and ``edges(src, dst)`` -> ``(node, component)``, the
    component being its least node.  Node values may be any orderable type."""
    def state(links: DataFrame):
        return links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()

    links = (edges.where(F.col("src") != F.col("dst"))
             .select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("other"))
             .distinct().checkpoint())
    before = state(links)
    while before[0]:
        links = star_round(links).checkpoint()
        now = state(links)
        if now == before:
            break
        before = now
    return (nodes.select("node").distinct().join(links, "node", "left")
            .select("node", F.coalesce("other", "node").alias("component")))


def _decimal(text: Column) -> Column:
    return text.cast("decimal(38,18)")


def match_key(records: DataFrame) -> Column:
    def norm(c: str) -> Column:
        return F.upper(F.regexp_replace(F.col(c), r"(?U)^\s+|\s+$", ""))
    return F.struct(
        F.col("cve_ent"), F.col("cve_mun"), norm("nom_estab").alias("nom_estab"),
        norm("nom_vial").alias("nom_vial"),
        F.regexp_replace(F.col("numero_ext"), r"(?U)^\s+|\s+$", "").alias("numero_ext"),
        F.round(_decimal(F.col("latitud")), 4).alias("lat"),
        F.round(_decimal(F.col("longitud")), 4).alias("lon"))


def link_establishments_across_ids(records: DataFrame) -> DataFrame:
    """Ids sharing name, address and position (through any chain of shared
    keys): one row per id in a component of two or more ids."""
    needed = ["id", "nom_estab", "cve_ent", "cve_mun", "nom_vial", "numero_ext"]
    base = records.where(F.col(needed[0]).isNotNull())
    for c in needed[1:]:
        base = base.where(F.col(c).isNotNull())
    base = base.where(coordinate_class(F.col("latitud"), F.col("longitud")) == "ok")
    keyed = base.select("id", match_key(base).alias("key")).distinct()
    hubs = keyed.groupBy("key").agg(F.min("id").alias("hub"))
    edges = (keyed.join(hubs, "key").where(F.col("id") != F.col("hub"))
             .select(F.col("id").alias("src"), F.col("hub").alias("dst")).checkpoint())       # the records are read once
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node")))
    comps = connected_components(nodes, edges)
    sized = comps.groupBy("component").agg(F.count("*").alias("size"))
    return (comps.join(sized, "component").where(F.col("size") >= 2)
            .select(F.col("node").alias("id"), "component", F.col("size").cast("long")))


def dense_cells(records: DataFrame, min_ids: int = 10) -> DataFrame:
    """Grid cells of 0.01 degree holding at least ``min_ids`` distinct ids, per period."""
    ok = records.where(F.col("id").isNotNull()
                       & (coordinate_class(F.col("latitud"), F.col("longitud")) == "ok"))
    cells = ok.select("snapshot_period", "id",
                      F.floor(_decimal(F.col("latitud")) * 100).cast("int").alias("cell_lat"),
                      F.floor(_decimal(F.col("longitud")) * 100).cast("int").alias("cell_lon"))
    return (cells.groupBy("snapshot_period", "cell_lat", "cell_lon")
            .agg(F.count_distinct("id").alias("establishments"))
            .where(F.col("establishments") >= min_ids))


def dense_zone_components(records: DataFrame, min_ids: int = 10) -> DataFrame:
    """Zones per period: connected clusters of dense cells touching at a side or corner."""
    dense = dense_cells(records, min_ids).cache()
    node = F.struct("snapshot_period", "cell_lat", "cell_lon")
    # each cell looks at the four neighbours "after" it; the other four see it
    offsets = F.array(*[F.struct(F.lit(a).alias("dl"), F.lit(b).alias("dn"))
                        for a, b in ((0, 1), (1, -1), (1, 0), (1, 1))])
    probes = dense.select("snapshot_period", "cell_lat", "cell_lon", F.explode(offsets).alias("o")).select(
        node.alias("src"), "snapshot_period",
        (F.col("cell_lat") + F.col("o.dl")).alias("cell_lat"), (F.col("cell_lon") + F.col("o.dn")).alias("cell_lon"))
    edges = probes.join(dense.select("snapshot_period", "cell_lat", "cell_lon"),
                        ["snapshot_period", "cell_lat", "cell_lon"]).select("src", node.alias("dst"))
    comps = connected_components(dense.select(node.alias("node")), edges)
    cells = dense.withColumn("node", node).join(comps, "node")
    zones = cells.groupBy("component").agg(F.count("*").alias("zone_cells"),
                                           F.sum("establishments").alias("zone_establishments"))
    zone_name = F.concat(F.col("component.cell_lat").cast("string"), F.lit(":"),
                         F.col("component.cell_lon").cast("string"))
    return (cells.join(zones, "component")
            .select("snapshot_period", "cell_lat", "cell_lon", F.col("establishments").cast("long"),
                    zone_name.alias("zone"), F.col("zone_cells").cast("long"),
                    F.col("zone_establishments").cast("long")))
