"""Recommend products to customers based on popularity and co-purchase affinity.

A product's score is the share of customers who bought it, plus an affinity bonus for each of the customer's
products that it is often bought with. A product with no bonus can only reach a customer's top N if it is among
the N most popular they have not bought. Scoring those and the products with a bonus therefore gives the exact
top N over the whole catalogue, without cross joining customers and products.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.analysis.baskets import build_invoice_baskets
from tallyhouse.analysis.lines import PURCHASE_KEY, completed, with_age_days
from tallyhouse.functions.expressions import alias_columns
from tallyhouse.models.evaluation import Evaluated
from tallyhouse.operators.cooccurrence import count_pairs
from tallyhouse.operators.frames import union_by_name
from tallyhouse.operators.graph import symmetrize_edges
from tallyhouse.operators.joins import lookup, tiled_join
from tallyhouse.operators.ordered import number_rows, running, running_sum
from tallyhouse.scratch import materialize

# Salting spreads one customer's candidates over up to this many tasks. Each task emits only its local top N.
NUM_SALT_BUCKETS = 8


def _get_co_purchase_candidates(
    history: DataFrame,
    purchases: DataFrame,
    products: DataFrame,
    min_shared: int,
    min_jaccard: Fraction,
) -> DataFrame:
    """Return co-purchased products per purchase. `affinity` is the share of the purchased product's baskets with both."""
    pairs = count_pairs(build_invoice_baskets(history), min_shared, min_jaccard)
    # Decimal sums do not depend on row order, which keeps the ranking deterministic.
    affinity = alias_columns(
        affinity="CAST(shared / if(node = item_a, support_a, support_b) AS decimal(8,7))"
    )
    edges = symmetrize_edges(pairs, "item_a", "item_b", *pairs.columns).select(
        *alias_columns(stock_code="node"), "partner", *affinity
    )
    partner_popularity = products.select(
        *alias_columns(partner="stock_code"), "popularity"
    )
    edges = lookup(materialize(edges), partner_popularity, ["partner"], bulky=True)
    candidates = tiled_join(purchases, materialize(edges), ["stock_code"])
    return candidates.select(
        "customer_id", *alias_columns(stock_code="partner"), "popularity", "affinity"
    )


def _get_popular_candidates(
    purchases: DataFrame, products: DataFrame, size: int
) -> DataFrame:
    """Return at least the `size` most popular products each customer has not bought, if that many exist."""
    purchase_ranks = lookup(
        purchases, products.select("stock_code", "rank"), ["stock_code"], bulky=True
    ).drop("stock_code")
    numbered_purchases = running(
        purchase_ranks, ["customer_id"], ["rank"], {"nth": running_sum("1")}
    )
    top_purchases = materialize(
        numbered_purchases.filter(f"nth = 1 OR rank - nth < {size}")
    )
    candidate_ranks = top_purchases.select(
        "customer_id",
        *alias_columns(
            rank=f"explode(sequence(if(nth = 1, 1, {size} + nth), {size} + nth))"
        ),
    )
    unpurchased_ranks = candidate_ranks.join(
        top_purchases, ["customer_id", "rank"], "left_anti"
    )
    return materialize(
        lookup(unpurchased_ranks, products, ["rank"], "inner", bulky=True).select(
            *PURCHASE_KEY, "popularity"
        )
    )


def _select_top_n(candidates: DataFrame, score_col: str, size: int) -> DataFrame:
    position = F.row_number().over(
        Window.partitionBy("customer_id").orderBy(F.desc(score_col), "stock_code")
    )
    ranked = candidates.select(
        "customer_id", *alias_columns(position=position), "stock_code", score_col
    )
    return ranked.filter(f"position <= {size}")


def product_recommendations(
    lines: DataFrame,
    size: int = 10,
    holdout_days: int = 90,
    min_shared: int = 5,
    min_jaccard: Fraction = Fraction(1, 16),
    affinity_weight: float = 0.1,
) -> Evaluated:
    """Recommend the top `size` products that each customer had not bought before the last `holdout_days`.

    Two products count as co-purchased if they share at least `min_shared` baskets and have a Jaccard similarity of
    at least `min_jaccard`. `affinity_weight` weights co-purchase affinity relative to popularity. The scores count
    the recommended products bought in the holdout, for both the model and a popularity-only baseline.
    """
    sales = with_age_days(completed(lines, *PURCHASE_KEY))
    history = sales.filter(f"age >= {holdout_days}")
    purchases = materialize(history.select(*PURCHASE_KEY).distinct())
    customer_count = max(purchases.select("customer_id").distinct().count(), 1)
    product_popularity = purchases.groupBy("stock_code").agg(
        *alias_columns(popularity=f"count(*) / {customer_count}")
    )
    products = number_rows(
        product_popularity, "rank", [F.desc("popularity"), "stock_code"]
    )

    popular_candidates = _get_popular_candidates(purchases, products, size)
    co_purchase_candidates = _get_co_purchase_candidates(
        history, purchases, products, min_shared, min_jaccard
    )
    unpurchased = (
        union_by_name(
            [
                co_purchase_candidates,
                popular_candidates,
                purchases.withColumn("is_bought", F.lit(True)),
            ]
        )
        .withColumn("salt", F.expr(f"pmod(hash(stock_code), {NUM_SALT_BUCKETS})"))
        .repartition("customer_id", "salt")
        .groupBy(*PURCHASE_KEY, "salt")
        .agg(
            *alias_columns(
                affinity="sum(affinity)",
                popularity="max(popularity)",
                is_bought="bool_or(is_bought)",
            )
        )
        .filter("is_bought IS NULL")
    )
    score = alias_columns(
        score=f"popularity + {affinity_weight} * coalesce(double(affinity), 0)"
    )
    recommendations = materialize(
        _select_top_n(unpurchased.select("*", *score), "score", size)
    )

    holdout_purchases = (
        sales.filter(f"age < {holdout_days}").select(*PURCHASE_KEY).distinct()
    )
    baseline = _select_top_n(popular_candidates, "popularity", size)
    hits = union_by_name([recommendations, baseline]).join(
        holdout_purchases, list(PURCHASE_KEY)
    )
    scores = hits.agg(
        *alias_columns(hits="count(score)", baseline_hits="count(popularity)")
    )
    return Evaluated(recommendations, scores.first().asDict())
