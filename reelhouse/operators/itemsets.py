"""Frequent itemset mining with Spark's parallel FP-growth."""

import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.operators.joins import join_key_aggregates
from reelhouse.operators.materialize import materialize, materialize_with_metric
from reelhouse.operators.parallelism import get_shuffle_partitions


def frequent_itemsets(
    basket_items: DataFrame, min_support: Fraction, min_baskets: int = 2
) -> DataFrame:
    """Find frequent itemsets of two or more items in `(basket, item)` rows.

    The result has the sorted `items`, the number of `baskets` that contain them, and their `lift`:
    the ratio of observed support to the support expected if the items were independent.
    """
    basket_items = materialize(basket_items.distinct())
    total_baskets = basket_items.select("basket").distinct().count()
    min_count = max(min_baskets, math.ceil(min_support * total_baskets))

    # Collect only frequent items to bound the size of each basket.
    frequent_items = materialize(
        basket_items.groupBy("item").count().filter(F.col("count") >= min_count)
    )
    baskets, basket_count = materialize_with_metric(
        join_key_aggregates(basket_items, frequent_items, "item", "semi")
        .groupBy("basket")
        .agg(F.collect_list("item").alias("items")),
        F.count("*"),
    )
    if not basket_count:
        return baskets.select(
            "items", F.lit(0).cast("long").alias("baskets"), F.lit(0.0).alias("lift")
        )

    # FP-growth uses ceil(minSupport * basket_count); subtracting 0.5 makes that exactly min_count.
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / basket_count,
        numPartitions=get_shuffle_partitions(baskets),
    )
    itemsets = fp_growth.fit(baskets).freqItemsets.filter(F.size("items") > 1)
    itemset_members = itemsets.select(
        F.sort_array("items").alias("items"),
        F.col("freq").alias("baskets"),
        F.explode("items").alias("item"),
    )
    expected_support = F.product(F.col("count") / total_baskets)
    return (
        join_key_aggregates(itemset_members, frequent_items, "item")
        .groupBy("items", "baskets")
        .agg((F.col("baskets") / total_baskets / expected_support).alias("lift"))
    )
