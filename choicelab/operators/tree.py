"""The fewest and shortest links that join a bounded set of units, such as the listed countries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def shortest_links(pairs: DataFrame, a: str, b: str, distance: str, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The rows of ``pairs`` that make up the minimum spanning tree; ties go by ``a``, then ``b``.

    A pair belongs to the tree exactly when no detour joins its ends by shorter links only. So
    each round joins the best known detours with each other, which doubles their length, and
    keeps for any two units the one whose longest link is shortest. ``store`` saves a table
    under a name and returns it; it cuts the plan after each round. Work grows with the cube
    of the number of units.
    """
    ranked = store(pairs.withColumn("_at", F.row_number().over(Window.orderBy(distance, a, b))), "pairs")
    ends = F.array(F.struct(F.col(a).alias("x"), F.col(b).alias("y")), F.struct(F.col(b).alias("x"), F.col(a).alias("y")))
    best = ranked.select(F.inline(ends), F.col("_at").alias("longest"))
    units = best.select("x").distinct().count()
    for i in range(max(units - 2, 0).bit_length()):
        onward = best.select(F.col("x").alias("y"), F.col("y").alias("z"), F.col("longest").alias("next"))
        detours = best.join(onward, "y").where("x <> z").select("x", F.col("z").alias("y"), F.greatest("longest", "next").alias("longest"))
        best = store(best.unionByName(detours).groupBy("x", "y").agg(F.min("longest").alias("longest")), f"detours-{i}")
    direct = (F.col(a) == F.col("x")) & (F.col(b) == F.col("y")) & (F.col("_at") == F.col("longest"))
    return ranked.join(best, direct, "left_semi").select(pairs.columns)
