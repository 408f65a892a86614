"""Product recommendations using item-based collaborative filtering on co-purchases.

Each product in a customer's basket adds a weighted vote to every product it was co-purchased with. The weight grows
with the square of the common buyer count, so a few strong associations outweigh many coincidental ones. Best sellers
co-occur with everything, so their scores are damped. Popularity also breaks ties, so best sellers act as the fallback
when a basket yields too few candidates.

Scoring is partitioned into tiles, each pairing a block of baskets with all the votes for one catalogue shard.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from ordermill.learning.holdout import days_before_latest
from ordermill.operators.baskets import (
    build_baskets,
    count_buyers,
    common_buyers,
    purchases,
)
from ordermill.operators.partitioning import repartition_for_explode
from ordermill.scratch import materialize
from ordermill.session import pickle_module_by_value
from ordermill.sources.warehouse import read_orders

TEST_DAYS = 90
POPULARITY_DAMPING = 0.8
# Approximate number of votes and purchases per tile, which bounds task memory. Larger inputs produce more tiles.
VOTES_PER_BLOCK = 1 << 22
PURCHASES_PER_BLOCK = 1 << 20

_SCORED = "product_id bigint, buyers bigint, score double, customer_id bigint"

pickle_module_by_value(__name__)


def product_recommendations(
    spark: SparkSession, data_dir: str, top: int = 5, backtest: bool = True
) -> DataFrame:
    """Recommend five products per customer, holding out the latest 90 days to flag the ones bought later."""
    purchases_df = purchases(read_orders(spark, data_dir)).dropna(subset="order_date")
    if not backtest:
        return recommend_products(purchases_df, top)
    is_test = col("order_date") > days_before_latest(
        purchases_df, "order_date", TEST_DAYS
    )
    join_keys = ["customer_id", "product_id"]
    test_df = (
        purchases_df.filter(is_test)
        .select(join_keys)
        .distinct()
        .withColumn("bought_later", lit(True))
    )
    recommended = (
        recommend_products(purchases_df.filter(~is_test), top)
        .join(test_df, join_keys, "left")
        .fillna(False, "bought_later")
    )
    return recommended.select("customer_id", "position", "product_id", "bought_later")


def recommend_products(purchases_df: DataFrame, top: int) -> DataFrame:
    """Return each customer's ``top`` products among those only others have bought, or fewer if candidates run out."""
    baskets = build_baskets(purchases_df)
    catalogue = materialize(_build_catalogue_with_votes(baskets))
    blocks, shards = (
        repartition_for_explode(df, "tile").groupBy("tile")
        for df in _assign_tiles(baskets, catalogue)
    )
    candidates = blocks.cogroup(shards).applyInArrow(
        lambda block, shard: _top_recommendations(block, shard, top), _SCORED
    )
    rank_window = Window.partitionBy("customer_id").orderBy(
        desc("score"), desc("buyers"), "product_id"
    )
    ranked = candidates.select(
        "customer_id", row_number().over(rank_window).alias("position"), "product_id"
    )
    return ranked.filter(col("position") <= top)


def _build_catalogue_with_votes(baskets: DataFrame) -> DataFrame:
    """Return each product with its ``buyers`` count and undamped ``votes``, which are null without co-purchases."""
    buyer_counts = count_buyers(baskets)
    vote = struct(
        col("product_id").alias("voter"),
        (col("common_buyers") ** 2 / col("buyers")).alias("weight"),
    )
    pairs = common_buyers(baskets).join(buyer_counts, "product_id")
    votes = pairs.groupBy(col("other_product_id").alias("product_id")).agg(
        collect_list(vote).alias("votes")
    )
    return buyer_counts.join(votes, "product_id", "left")


def _assign_tiles(baskets: DataFrame, catalogue: DataFrame) -> list[DataFrame]:
    """Replicate the rows of both tables by ``tile``, so that each basket-product pair shares exactly one tile."""
    products, num_purchases = catalogue.agg(count("*"), F.sum("buyers")).first()
    num_shards = min(ceil(products**2 / VOTES_PER_BLOCK), products) or 1
    num_blocks = ceil((num_purchases or 1) / PURCHASES_PER_BLOCK)
    block_start = pmod(xxhash64("customer_id"), num_blocks) * num_shards
    shard = pmod(xxhash64("product_id"), num_shards)
    candidates = catalogue.select("product_id", "buyers", "votes.voter", "votes.weight")
    return [
        baskets.withColumn(
            "tile", explode(sequence(block_start, block_start + num_shards - 1))
        ),
        candidates.withColumn(
            "tile",
            explode(sequence(shard, lit(num_blocks * num_shards - 1), lit(num_shards))),
        ),
    ]


def _top_recommendations(baskets: pa.Table, candidates: pa.Table, top: int) -> pa.Table:
    """Return each customer's top-scoring ``candidates``, excluding past purchases. Either table may be empty."""
    candidates = candidates.sort_by(
        [("buyers", "descending"), ("product_id", "ascending")]
    )
    purchased_ids = pc.list_flatten(baskets["basket"]).to_numpy()
    products, row_indices = np.unique(purchased_ids, return_inverse=True)
    votes = _build_vote_matrix(pa.array(products), candidates)
    shape = (len(baskets), min(top, len(candidates)))
    top_indices = np.empty(shape, np.int64)
    top_scores = np.empty(shape)
    end_offsets = np.cumsum(pc.list_value_length(baskets["basket"]).to_numpy())
    for customer_idx, basket in enumerate(np.split(row_indices, end_offsets)[:-1]):
        scores = votes[np.sort(basket)].sum(axis=0)
        top_indices[customer_idx] = np.argsort(-scores, kind="stable")[:top]
        top_scores[customer_idx] = scores[top_indices[customer_idx]]
    result = (
        candidates.select(["product_id", "buyers"])
        .take(top_indices.ravel())
        .append_column("score", [top_scores.ravel()])
    )
    result = result.append_column(
        "customer_id", [np.repeat(baskets["customer_id"].to_numpy(), shape[1])]
    )
    return result.filter(pc.is_finite(result["score"]))


def _build_vote_matrix(products: pa.Array, candidates: pa.Table) -> np.ndarray:
    """Build the popularity-damped vote matrix, with ``products`` as rows and ``candidates`` as columns."""

    def get_row_indices(ids: pa.ChunkedArray) -> np.ndarray:
        return pc.index_in(ids, products).fill_null(len(products)).to_numpy()

    # IDs that aren't in ``products`` map to an extra last row, which is dropped on return.
    votes = np.zeros((len(products) + 1, len(candidates)))
    col_indices = pc.list_parent_indices(candidates["voter"]).to_numpy()
    votes[get_row_indices(pc.list_flatten(candidates["voter"])), col_indices] = (
        pc.list_flatten(candidates["weight"]).to_numpy()
    )
    votes /= candidates["buyers"].to_numpy() ** POPULARITY_DAMPING
    # Mask each product against itself, so that products already in the basket are never recommended.
    votes[get_row_indices(candidates["product_id"]), np.arange(len(candidates))] = (
        -np.inf
    )
    return votes[:-1]
