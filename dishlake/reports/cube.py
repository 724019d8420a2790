"""Sales cube per currency, with all subtotals over platform, month, delivery type and status."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count, count_if, grouping, trunc, when

from dishlake.functions.measures import safe_divide
from dishlake.functions.times import truncate_to_day
from dishlake.schema import MONEY_TOTAL, define_table

DIMENSIONS = {
    "platform_id": "bigint",
    "order_month": "date",
    "delivery_type": "string",
    "order_status": "string",
}
# ``grain`` lists the dimensions a row is grouped by, to distinguish subtotals from null values.
SALES_CUBE = define_table(
    "sales_cube",
    grain="string",
    currency_code="string",
    **DIMENSIONS,
    order_count="bigint",
    restaurant_count="bigint",
    discounted_orders="bigint",
    total_value=MONEY_TOTAL,
    total_discount=MONEY_TOTAL,
    avg_basket_size="double",
)


def build_sales_cube(orders: DataFrame) -> DataFrame:
    """Return one row per currency, grouping set and combination of dimension values.

    Orders are pre-aggregated per restaurant at the finest grain, so only those sums are expanded
    into the sixteen grouping sets. Restaurants are then counted in a second aggregation, because a
    distinct count would expand the rows again.
    """
    measures = {
        "order_count": count("*"),
        "discounted_orders": count_if(col("discount_amount") > 0),
        "total_value": F.sum("order_value"),
        "total_discount": F.sum("discount_amount"),
        "dishes": F.sum("basket_size"),
        "baskets": count("basket_size"),
    }
    sum_exprs = [F.sum(name).alias(name) for name in measures]
    base_keys = ["currency_code", "restaurant_id"]
    subset_sizes = range(len(DIMENSIONS) + 1)
    subsets = (
        subset for size in subset_sizes for subset in combinations(DIMENSIONS, size)
    )
    grain = concat_ws(",", *(when(grouping(name) == 0, name) for name in DIMENSIONS))
    cube_df = (
        orders.withColumn(
            "order_month", trunc(truncate_to_day("order_datetime"), "month")
        )
        .groupBy(*base_keys, *DIMENSIONS)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .groupingSets(
            [[*base_keys, *subset] for subset in subsets], *base_keys, *DIMENSIONS
        )
        .agg(grain.alias("grain"), *sum_exprs)
        .groupBy("grain", "currency_code", *DIMENSIONS)
        .agg(count("restaurant_id").alias("restaurant_count"), *sum_exprs)
    )
    return SALES_CUBE.conform(
        cube_df.withColumn("avg_basket_size", safe_divide("dishes", "baskets"))
    )
