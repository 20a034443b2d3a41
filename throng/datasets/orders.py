"""Order microdata, with a taxonomy derived partly from dimension tables.

Here k counts orders. An equivalence class may consist entirely of one customer's orders, so a release
that must protect customers needs `DistinctUnits` on `customer_key`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from throng.sources.settings import load_edges
from throng.taxonomy import Taxonomy
from throng.toolkit.joins import join_lookup

VALUE_BAND = "value_band"
HIGH_VALUE_THRESHOLD = 250_000

FIXED_TREES = {
    "segment": {
        "Any": ["Home", "Industry"],
        "Home": ["FURNITURE", "HOUSEHOLD"],
        "Industry": ["AUTOMOBILE", "BUILDING", "MACHINERY"],
    },
    "priority": {
        "Any": ["Expedited", "Routine"],
        "Expedited": ["1-URGENT", "2-HIGH"],
        "Routine": ["3-MEDIUM", "4-NOT SPECIFIED", "5-LOW"],
    },
    "status": {"Any": ["Active", "F"], "Active": ["O", "P"]},
}


def join_nations_with_regions(nation: DataFrame, region: DataFrame) -> DataFrame:
    return nation.join(region, F.expr("n_regionkey = r_regionkey")).selectExpr(
        "n_nationkey AS nation_key", "n_name AS nation", "r_name AS region"
    )


def build_order_taxonomy(nations: DataFrame) -> Taxonomy:
    """Build and validate the region-to-nation hierarchy, then append the fixed trees."""
    edges = nations.selectExpr(
        "'nation' AS attribute",
        "stack(3, 'Any', NULL, region, 'Any', nation, region) AS (node, parent_node)",
    )
    return load_edges(edges.distinct(), ["nation"]) + Taxonomy.from_children(
        FIXED_TREES
    )


def build_order_microdata(
    orders: DataFrame, customer: DataFrame, nations: DataFrame
) -> DataFrame:
    """Return one row per order, dropping orders without a matching customer and nation."""
    customers = customer.selectExpr(
        "c_custkey AS customer_key",
        "c_nationkey AS nation_key",
        "c_mktsegment AS segment",
    )
    facts = orders.selectExpr(
        "o_custkey AS customer_key",
        "o_orderpriority AS priority",
        "o_orderstatus AS status",
        f"""CASE WHEN isnan(o_totalprice) THEN NULL
                 WHEN o_totalprice > {HIGH_VALUE_THRESHOLD} THEN 'high'
                 WHEN o_totalprice <= {HIGH_VALUE_THRESHOLD} THEN 'low' END AS {VALUE_BAND}""",
    )
    return join_lookup(
        facts,
        join_lookup(customers, nations, ["nation_key"], "inner"),
        ["customer_key"],
        "inner",
    )
