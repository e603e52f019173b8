"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """Rows (id, component) for every id in links (a, b): the smallest id that links reach.

    Each round points all neighbours of an id at the smallest of them, first the larger neighbours, then
    the smaller ones, until every id points straight at its component.  The rounds grow with the
    logarithm of the longest chain.  Each round is a written table; ids with many links cost a partial
    minimum and a join that Spark can split.
    """
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select(F.col("a").alias("own"), F.least("own", "least").alias("least"))
        larger = both.join(least, both.a == least.own).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a > b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "own")
        smaller = larger.join(least, larger.a == least.own).select("b", "least").union(least.select("own", "least"))
        links = written(smaller.toDF("a", "b").where("a > b").distinct(), "links")
