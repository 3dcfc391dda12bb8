"""Connected components with built-in functions alone.

The graph is rewired until it is a forest of stars (Kiveris et al., "Connected components in
MapReduce and beyond", 2014). The number of edges never grows, and a hub costs a partial aggregate
and a join that adaptive execution can split.
"""

from pyspark.sql import DataFrame

from civicline.functions.sql import exprs
from civicline.scratch import Materializer


def find_connected_components(edges: DataFrame, store: Materializer) -> DataFrame:
    """Each `node` that is connected to a smaller one, with the smallest as its `root`.

    `edges` has two non-null columns of one ordered type; direction and repeats don't matter.
    """
    ends = edges.toDF("a", "b").filter("a != b")
    edges = store(
        ends.selectExpr("greatest(a, b) AS high", "least(a, b) AS low").distinct()
    )
    while True:
        nodes = store(
            edges.selectExpr("stack(2, high, low, low, NULL) AS (node, smaller)")
            .groupBy("node")
            .agg(*exprs("min(smaller) AS root", "count(*) AS degree"))
            .filter("root IS NOT NULL")
        )
        if nodes.filter("degree > 1").isEmpty():
            return nodes.select("node", "root")
        # Large star: the larger neighbours of a node move on to its smallest neighbour.
        moved = store(
            edges.join(
                nodes.selectExpr("node AS low", "root"), "low", "left"
            ).selectExpr("high", "coalesce(root, low) AS low")
        )
        # Small star: a node and its smaller neighbours all move to the smallest of them.
        roots = store(moved.groupBy("high").agg(*exprs("min(low) AS root")))
        edges = store(
            moved.join(roots, "high")
            .selectExpr("IF(low = root, high, low) AS high", "root AS low")
            .distinct()
        )
