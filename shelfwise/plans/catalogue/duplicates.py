"""Detection of item numbers that probably refer to the same product."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    lit,
    max_by,
    upper,
    when,
)

from shelfwise.functions.numbers import exact_sum
from shelfwise.inputs import Inputs
from shelfwise.operators.components import connected_components, build_edges_by_key
from shelfwise.operators.skew import salted_join
from shelfwise.session import materialize

_VALID_BARCODE_PATTERN = r"\A(?!0+\z)[0-9]{8,14}\z"


def group_duplicates(items: DataFrame) -> DataFrame:
    """Group flattened catalogue records by uid, valid barcode or case-insensitive item number.

    Groups are connected components, so matches are transitive. Items without a match are omitted.
    """
    match_keys = array(
        concat(lit("uid:"), "uid"),
        concat(lit("number:"), upper("item")),
        when(
            col("barcode").rlike(_VALID_BARCODE_PATTERN),
            concat(lit("barcode:"), "barcode"),
        ),
    )
    node_keys = items.select(
        col("item").alias("node"), explode(match_keys).alias("key")
    )
    components = connected_components(build_edges_by_key(node_keys.dropna()))
    groups = materialize(components.toDF("item", "group_item"))

    # All item numbers of a uid are in the same group, so any can be the join key for its stock.
    uid_stock = items.groupBy("uid").agg(
        F.min("item").alias("item"), max_by("stock", "record_no").alias("stock")
    )
    item_stock = uid_stock.groupBy("item").agg(exact_sum(col("stock")).alias("stock"))
    totals = (
        groups.join(item_stock, "item", "left")
        .groupBy("group_item")
        .agg(
            count("*").alias("group_size"),
            F.sum("stock").cast("double").alias("group_stock"),
        )
    )
    return salted_join(groups, totals, "group_item", "inner").select(
        "item", "group_item", "group_size", "group_stock"
    )


def duplicate_item_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report groups of probable duplicate items, with their combined stock.

    Returns one row per item in a group of two or more. ``group_item`` is the group's smallest
    item number.
    """
    return group_duplicates(Inputs(spark, data_dir).items())
