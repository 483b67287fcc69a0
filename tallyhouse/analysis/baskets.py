"""Market basket analysis and product description similarity."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.analysis.lines import completed
from tallyhouse.functions.expressions import alias_columns
from tallyhouse.functions.numbers import ratio
from tallyhouse.functions.text import UNKNOWN
from tallyhouse.layers.dimensions import NO_DESCRIPTION
from tallyhouse.operators import itemsets
from tallyhouse.operators.cooccurrence import Baskets, count_pairs
from tallyhouse.operators.graph import symmetrize_edges, connected_components, page_rank
from tallyhouse.operators.similarity import find_similar_pairs


def build_invoice_baskets(lines: DataFrame) -> Baskets:
    """Build one basket per invoice from the distinct known products on its completed lines, with no size limit."""
    return Baskets.of(completed(lines, "stock_code"), "invoice_no", "stock_code")


def product_pairs(lines: DataFrame, min_baskets: int = 10) -> DataFrame:
    """Return product pairs that co-occur in at least `min_baskets` baskets, with lift and confidence both ways."""
    baskets = build_invoice_baskets(lines)
    pairs = count_pairs(baskets, min_baskets).select(
        *alias_columns(
            code_a="least(item_a, item_b)",
            code_b="greatest(item_a, item_b)",
            pair_baskets="shared",
            baskets_a="if(item_a < item_b, support_a, support_b)",
            baskets_b="if(item_a < item_b, support_b, support_a)",
        )
    )
    return pairs.withColumns(
        {
            "confidence_a_to_b": ratio("pair_baskets", "baskets_a"),
            "confidence_b_to_a": ratio("pair_baskets", "baskets_b"),
            "lift": ratio(
                f"double(pair_baskets) * {baskets.count}",
                "double(baskets_a) * baskets_b",
            ),
        }
    )


def association_rules(
    lines: DataFrame,
    min_baskets: int = 20,
    min_basket_share: Fraction = Fraction(1, 1000),
    min_confidence: Fraction = Fraction(6, 10),
    max_products: int = 4,
) -> DataFrame:
    """Mine single-consequent association rules from itemsets that meet both absolute and relative minimum support."""
    baskets = build_invoice_baskets(lines)
    min_support = max(min_baskets, math.ceil(baskets.count * min_basket_share))
    return itemsets.association_rules(
        baskets, min_support, max_products, min_confidence
    )


def product_families(
    lines: DataFrame, min_baskets: int = 5, min_jaccard: Fraction = Fraction(1, 8)
) -> DataFrame:
    """Group products into connected components of the co-purchase graph, each labeled by its lowest stock code."""
    baskets = build_invoice_baskets(lines)
    edges = symmetrize_edges(
        count_pairs(baskets, min_baskets, min_jaccard), "item_a", "item_b"
    )
    products = baskets.postings.select(*alias_columns(node="item")).distinct()
    return connected_components(products, edges).toDF(
        "stock_code", "family_code", "family_size"
    )


def product_centrality(
    lines: DataFrame, min_baskets: int = 10, iterations: int = 20
) -> DataFrame:
    """Compute each product's PageRank in the co-purchase graph, with edges weighted by shared basket count."""
    pairs = count_pairs(build_invoice_baskets(lines), min_baskets).withColumnRenamed(
        "shared", "weight"
    )
    edges = symmetrize_edges(pairs, "item_a", "item_b", "weight")
    return page_rank(edges, iterations).withColumnRenamed("node", "stock_code")


def similar_descriptions(
    products: DataFrame, min_similarity: Fraction = Fraction(8, 10)
) -> DataFrame:
    """Find likely duplicate pairs in the product dimension by the token similarity of their descriptions."""
    described_products = products.filter(
        (F.col("stock_code") != UNKNOWN)
        & (F.col("product_description") != NO_DESCRIPTION)
    )
    token_columns = alias_columns(
        id="upper(stock_code)",
        tokens="array_remove(split(upper(product_description), ' '), '')",
    )
    return find_similar_pairs(
        described_products.select(*token_columns), min_similarity
    ).toDF("code_a", "code_b", "similarity")
