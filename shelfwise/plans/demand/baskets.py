"""Market basket analysis: items that customers buy on the same invoice."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfwise.functions.numbers import finite_or_null, null_as_zero
from shelfwise.inputs import Inputs
from shelfwise.operators.frames import drop_null_rows
from shelfwise.operators.ordered import add_cumulative_ranking
from shelfwise.operators.skew import (
    GROUPS_PER_TASK,
    MAX_BROADCAST_KEYS,
    deal,
    salted_join,
)
from shelfwise.session import materialize

MIN_BASKETS = 5
ITEMS_PER_TILE = 256
BASKETS_PER_SHARD = 20_000
MAX_BROADCAST_ITEMS = 50_000

_MASK_BITS = 63


def find_frequent_pairs(
    baskets: DataFrame,
    min_baskets: int = MIN_BASKETS,
    tile_items: int = ITEMS_PER_TILE,
    lane_baskets: int = BASKETS_PER_SHARD,
    max_broadcast_items: int = MAX_BROADCAST_ITEMS,
) -> DataFrame:
    """Return item pairs that co-occur in at least ``min_baskets`` of the ``(basket, item)`` baskets.

    Every basket is counted, but the largest few are not expanded into pairs, since a placeholder
    invoice number may cover much of the catalogue. Fewer than ``min_baskets`` are excluded, so each
    frequent pair also occurs in another basket. A per-item bitmask records membership in the
    excluded baskets.

    Candidate pairs are not shuffled individually. Each item is shuffled with an array of its
    partners' IDs, and infrequent pairs are pruned within the task. An item in more than
    ``lane_baskets`` baskets is counted across several shards (``lanes``).

    The input may contain duplicates. Most are detected only after grouping by basket, where they
    are counted as self-pairs and later subtracted from the item's line count.
    """
    baskets, basket_sizes = _deduplicate_and_size_baskets(baskets, tile_items)
    largest_baskets = basket_sizes.orderBy(desc("count"), "basket").limit(
        min(min_baskets - 1, _MASK_BITS)
    )
    basket_bit = lit(0).cast("long")
    for bit_index, row in enumerate(largest_baskets.collect()):
        basket_bit = when(col("basket") == row.basket, 1 << bit_index).otherwise(
            basket_bit
        )

    line_count = count_if(basket_bit == 0) + bit_count(bit_or(basket_bit))
    item_counts = baskets.groupBy("item").agg(
        line_count.alias("count"), bit_or(basket_bit).alias("mask")
    )
    items = _assign_item_ids(item_counts.filter(col("count") >= min_baskets))
    basket_items = _join_items(
        baskets.filter(basket_bit == 0), items, max_broadcast_items
    )
    num_shards = ceil(col("count") / lane_baskets).cast("int").alias("lanes")
    basket_items = basket_items.select(
        "basket", "id", num_shards, bit_count("mask").alias("unpaired")
    )

    size = when(basket_bit == 0, col("count")).otherwise(0)
    totals = basket_sizes.agg(
        count("*"), F.sum(size), F.sum(size * (size - 1) / 2)
    ).first()
    total_baskets, total_lines, total_pairs = (int(total or 0) for total in totals)
    candidates = _build_pair_candidates(
        basket_items, basket_sizes, tile_items, total_lines
    )
    item_id = col("ids")[0]
    partner_ids = F.slice("ids", 2, F.size("ids"))
    keep_pair = (col("a") == col("b")) | (col("count") + col("unpaired") >= min_baskets)
    pairs = materialize(
        deal(candidates, [item_id, "lane"], total_pairs, GROUPS_PER_TASK)
        .withColumn("a", item_id)
        .withColumn("b", explode(partner_ids))
        .groupBy("a", "b", "lane", "lanes", "unpaired")
        .count()
        .filter(keep_pair | (col("lanes") > 1))
        .groupBy("a", "b")
        .agg(F.sum("count").alias("count"), F.max("unpaired").alias("unpaired"))
        .filter(keep_pair)
    )

    duplicate_counts = pairs.filter("a = b").selectExpr("a AS id", "count AS repeats")
    basket_count = (col("count") - null_as_zero("repeats")).alias("baskets")
    item_details = struct("item", basket_count, "mask")
    item_lookup = materialize(
        items.join(duplicate_counts, "id", "left").select("id", item_details)
    )
    shared_excluded_count = bit_count(col("mask_a").bitwiseAND(col("mask_b")))
    pair_count = col("together")
    count_a = col("baskets_a")
    count_b = col("baskets_b")
    return (
        pairs.filter("a != b")
        .join(item_lookup.toDF("a", "one"), "a")
        .join(item_lookup.toDF("b", "other"), "b")
        .select(
            least("one", "other").alias("a"),
            greatest("one", "other").alias("b"),
            "count",
        )
        .select("a.*", "b.*", "count")
        .toDF("item_a", "baskets_a", "mask_a", "item_b", "baskets_b", "mask_b", "count")
        .withColumn("together", col("count") + shared_excluded_count)
        .filter(pair_count >= min_baskets)
        .select(
            *("item_a", "item_b", pair_count, count_a, count_b),
            (pair_count / count_a).alias("confidence_ab"),
            (pair_count / count_b).alias("confidence_ba"),
            (
                pair_count * float(total_baskets) / (count_a.cast("double") * count_b)
            ).alias("lift"),
        )
    )


def items_sold_together(
    spark: SparkSession, data_dir: str, min_baskets: int = MIN_BASKETS
) -> DataFrame:
    """Return item pairs that often share an invoice, so their reorders can be coordinated.

    Only positive quantities count. A ``lift`` above 1 means the items co-occur more often than
    expected by chance.
    """
    positive_sales = (
        Inputs(spark, data_dir)
        .period_sales()
        .filter(finite_or_null(col("quantity")) > 0)
    )
    lines = drop_null_rows(positive_sales, "invoice_no", "item")
    lines = lines.select(col("invoice_no").alias("basket"), "item")
    return find_frequent_pairs(lines, min_baskets)


def _deduplicate_and_size_baskets(
    lines: DataFrame, tile_items: int
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate large baskets, and return the remaining lines and their ``count`` per basket.

    Only large baskets justify the extra shuffle, since duplicates would multiply their tile count.
    """
    lines = materialize(lines)
    line_counts = materialize(lines.groupBy("basket").count())
    is_large = col("basket").isNotNull() & (col("count") > tile_items)
    large_counts = materialize(line_counts.filter(is_large))
    sized_lines = _with_basket_size(lines, large_counts)
    small_basket_lines = sized_lines.filter(col("count").isNull()).drop("count")
    large_basket_lines = drop_null_rows(sized_lines, "count").drop("count")
    row_count = large_counts.agg(F.sum("count")).first()[0] or 0
    large_basket_lines = materialize(
        deal(
            large_basket_lines, large_basket_lines.columns, row_count, GROUPS_PER_TASK
        ).distinct()
    )
    basket_sizes = line_counts.filter(~is_large).unionByName(
        materialize(large_basket_lines.groupBy("basket").count())
    )
    return small_basket_lines.unionByName(large_basket_lines), basket_sizes


def _with_basket_size(rows: DataFrame, large_baskets: DataFrame) -> DataFrame:
    """Left-join each basket's ``count`` from ``large_baskets``; it is null for other baskets."""
    if large_baskets.count() <= MAX_BROADCAST_KEYS:
        return rows.join(broadcast(large_baskets), "basket", "left")
    return salted_join(rows, large_baskets, "basket", sizes=large_baskets)


def _assign_item_ids(items: DataFrame) -> DataFrame:
    """Add each item's rank by ``count`` as its ``id``, a more compact key than the item string."""
    items = materialize(items)
    rank = col("place").cast("int" if items.count() < 2**31 else "long")
    ranked = add_cumulative_ranking(items, "count", [desc("count"), "item"])
    return materialize(ranked.select(*items.columns, rank.alias("id")))


def _join_items(
    lines: DataFrame, items: DataFrame, max_broadcast_items: int
) -> DataFrame:
    """Join lines to items, with a broadcast join for top sellers and a salted join for the rest."""
    top_items = broadcast(items.filter(col("id") <= max_broadcast_items))
    tail_items = items.filter(col("id") > max_broadcast_items)
    tail_lines = salted_join(
        lines.join(top_items, "item", "left_anti"),
        tail_items,
        "item",
        "inner",
        sizes=tail_items,
    )
    return lines.join(top_items, "item").unionByName(tail_lines)


def _build_pair_candidates(
    basket_items: DataFrame, basket_sizes: DataFrame, tile_items: int, rows: int
) -> DataFrame:
    """Build an ``ids`` array per basket item: its own ID, then those of the partners sorted after it.

    IDs are sorted descending, so top sellers come last. Large baskets are split into tiles. A
    duplicate line is paired only with its own item.
    """
    sized_items = _with_basket_size(
        basket_items, basket_sizes.filter(col("count") > tile_items)
    )
    item_chunk = pmod(xxhash64("id"), "chunks")
    tile_keys = ["basket", "chunks", "row", "column"]
    tiled_items = (
        sized_items.withColumn(
            "chunks", coalesce(ceil(col("count") / tile_items), lit(1))
        )
        .withColumn("other", explode(sequence(lit(0), col("chunks") - 1)))
        .withColumns(
            {"row": least(item_chunk, "other"), "column": greatest(item_chunk, "other")}
        )
        .select("id", *tile_keys, "lanes", "unpaired")
    )
    sorted_items = sort_array(
        collect_list(struct("id", "lanes", "unpaired")), asc=False
    )
    tiles = (
        deal(tiled_items, tile_keys, rows, GROUPS_PER_TASK)
        .groupBy(*tile_keys)
        .agg(sorted_items.alias("members"))
    )

    following_ids = F.slice("ids", col("place") + 2, F.size("ids"))
    cross_chunk_ids = F.filter(
        following_ids, lambda other_id: pmod(xxhash64(other_id), "chunks") != item_chunk
    )
    partner_ids = (
        when(col("row") != col("column"), cross_chunk_ids)
        .when(get("ids", col("place") + 1) == col("id"), array("id"))
        .otherwise(array_distinct(following_ids))
    )
    shard = pmod(xxhash64("basket"), col("lanes")).alias("lane")
    return (
        tiles.withColumn("ids", col("members.id"))
        .select(*tile_keys, "ids", posexplode("members").alias("place", "member"))
        .select(*tile_keys, "ids", "place", "member.*")
        .filter(col("place") + 1 < F.size("ids"))
        .select(
            shard, "lanes", "unpaired", concat(array("id"), partner_ids).alias("ids")
        )
    )
