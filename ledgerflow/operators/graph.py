"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.tables import stage
from ledgerflow.storage import new_work_dir


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (columns ``a`` and ``b``); a component is named by its smallest node.

    Every node points to a node of its component with a smaller or equal name.
    In each round a node that sees a smaller name at a neighbour takes it and
    hands it on to the node that it pointed to, and then all nodes skip one step
    of their way.  So whole groups join at once, and long chains take few rounds.
    Links with a null end are ignored.
    """
    both = links.select("a", "b").union(links.select("b", "a")).filter("a is not null and b is not null").distinct()
    both = stage(spark, both, new_work_dir(spark, "links"))
    names = both.groupBy("a").agg(F.min("b").alias("near")).select(F.col("a").alias("node"), F.least("a", "near").alias("component"))
    while True:
        names = stage(spark, names, new_work_dir(spark, "components"))
        theirs = names.select(F.col("node").alias("b"), F.col("component").alias("theirs"))
        near = both.join(theirs, "b").groupBy("a").agg(F.min("theirs").alias("near"))
        seen = names.join(near, names.node == near.a)
        own = F.struct("node", F.least("component", "near").alias("via"), F.col("component").alias("before"))
        handed_on = F.when(F.col("near") < F.col("component"), F.struct(F.col("component").alias("node"), F.col("near").alias("via"), F.lit(None).cast(names.schema["component"].dataType).alias("before")))
        pointers = seen.select(F.inline(F.array_compact(F.array(own, handed_on))))
        closer = pointers.groupBy("node").agg(F.min("via").alias("via"), F.max("before").alias("before"))
        closer = stage(spark, closer, new_work_dir(spark, "components"))
        if closer.filter("via < before").isEmpty():
            return names
        beyond = closer.select(F.col("node").alias("via"), F.col("via").alias("beyond"))
        names = closer.join(beyond, "via").select("node", F.col("beyond").alias("component"))
