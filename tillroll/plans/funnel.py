"""Next-purchase funnels: customers' orders in sequence, their product baskets, and
the product-to-product transitions between consecutive orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import days_between, full_id
from tillroll.operators.core import sequence_number
from tillroll.plans import staging
from tillroll.session import stored
from tillroll.sources.raw import RawSources

# Order of a customer's orders: time ascending with unknown times first, then order id
# compared as text.
def order_sequence(orders: DataFrame):
    order_id = F.col("order_id")
    is_short = dict(orders.dtypes)["order_id"] == "binary"
    return [F.col("ordered_at").asc_nulls_first(), (full_id(order_id) if is_short else order_id).asc()]


def number_customer_orders(orders: DataFrame) -> DataFrame:
    """Staged orders (once per id) of known customers with `customer_order_number`.

    Numbering is skew-safe: a customer with a huge order history (a shared corporate
    account) is numbered day by day instead of landing in one window partition.
    """
    return sequence_number(
        orders, "customer_id", F.to_date("ordered_at"), order_sequence(orders), "customer_order_number"
    )


def customer_order_sequence(raw: RawSources) -> DataFrame:
    """Every order once, numbered within its customer; null customers get a null number."""
    orders = staging.orders_once(raw.orders, amounts=False).select(
        "order_id", "customer_id", "ordered_at", "store_id"
    )
    numbered = number_customer_orders(orders)
    guests = orders.where(F.col("customer_id").isNull()).withColumn(
        "customer_order_number", F.lit(None).cast("bigint")
    )
    return numbered.unionByName(guests).select(
        "order_id", "customer_id", "ordered_at", "store_id", "customer_order_number"
    )


def basket_lines(items: DataFrame, products: DataFrame) -> DataFrame:
    """(order_id, sku, units) for SKUs that exactly match a product.

    Items are expected once per id.  The product check is a semi-join on the menu, and
    units are a map-side combined count per (order, SKU).
    """
    known = items.join(products.select("sku"), "sku", "left_semi")
    return known.groupBy("order_id", "sku").agg(F.count(F.lit(1)).cast("bigint").alias("units"))


def order_baskets(raw: RawSources) -> DataFrame:
    """Distinct known products per existing order, with units sold of each."""
    orders = staging.orders_once(raw.orders, amounts=False).select("order_id", "customer_id", "ordered_at")
    products = staging.stg_products(raw.products).select("sku", "product_name", "product_type")
    lines = basket_lines(staging.items_once(raw.items), products)
    return (
        lines.join(orders, "order_id")
        .join(products, "sku")
        .select("order_id", "customer_id", "ordered_at", "sku", "product_name", "product_type", "units")
    )


def sequenced_baskets(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Basket SKUs of numbered orders: (customer_id, n, order_id, ordered_at, order_date, sku).

    Orders are numbered before baskets are attached, so an order with an empty basket
    keeps its number and breaks the chain through it.
    """
    numbered = number_customer_orders(
        orders.select("order_id", "customer_id", "ordered_at", "order_date")
    )
    lines = basket_lines(items, products).select("order_id", "sku")
    return numbered.join(lines, "order_id").select(
        "customer_id",
        F.col("customer_order_number").alias("n"),
        "order_id",
        "ordered_at",
        "order_date",
        "sku",
    )


def consecutive_pairs(baskets: DataFrame, step: int = 1) -> DataFrame:
    """Join each basket row to the rows of the same customer's order n + step.

    The equi-join key is (customer, order number), so even a customer with millions of
    orders spreads over many keys; each key pairs two bounded baskets.
    """
    prev = baskets.select(
        "customer_id",
        F.col("n").alias("_n"),
        F.col("order_id").alias("previous_order_id"),
        F.col("ordered_at").alias("previous_ordered_at"),
        F.col("order_date").alias("_previous_date"),
        F.col("sku").alias("previous_product_sku"),
    )
    nxt = baskets.select(
        "customer_id",
        (F.col("n") - F.lit(step)).alias("_n"),
        F.col("order_id").alias("next_order_id"),
        F.col("ordered_at").alias("next_ordered_at"),
        F.col("order_date").alias("_next_date"),
        F.col("sku").alias("next_product_sku"),
    )
    return prev.join(nxt, ["customer_id", "_n"])


def transitions_from(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Transitions by SKU only; names and types are attached by the caller."""
    baskets = sequenced_baskets(orders, items, products)
    pairs = consecutive_pairs(baskets)
    return pairs.select(
        "customer_id", "previous_order_id", "next_order_id", "previous_ordered_at",
        "next_ordered_at",
        days_between(F.col("_next_date"), F.col("_previous_date")).alias("days_between_orders"),
        "previous_product_sku", "next_product_sku",
    )


def with_product_names(df: DataFrame, products: DataFrame, sides=("previous", "next")) -> DataFrame:
    """Attach name and type for `<side>_product_sku` columns from the (broadcast) menu."""
    out = df
    for side in sides:
        named = products.select(
            F.col("sku").alias(f"{side}_product_sku"),
            F.col("product_name").alias(f"{side}_product_name"),
            F.col("product_type").alias(f"{side}_product_type"),
        )
        out = out.join(named, f"{side}_product_sku", "left")
    return out


TRANSITION_COLUMNS = [
    "customer_id", "previous_order_id", "next_order_id", "previous_ordered_at",
    "next_ordered_at", "days_between_orders", "previous_product_sku", "previous_product_name",
    "previous_product_type", "next_product_sku", "next_product_name", "next_product_type",
]


def product_funnel_transitions(raw: RawSources) -> DataFrame:
    products = staging.stg_products(raw.products)
    t = transitions_from(
        staging.orders_once(raw.orders, amounts=False), staging.items_once(raw.items), products
    )
    return with_product_names(t, products).select(*TRANSITION_COLUMNS)


def funnel_from(transitions: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Aggregate transitions per (by..., previous SKU, next SKU) with the next-purchase share.

    The share window runs over the aggregated pairs, which are bounded by the square
    of the menu size per group.
    """
    keys = [*by, "previous_product_sku", "next_product_sku"]
    agg = transitions.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("bigint").alias("transition_count"),
        F.countDistinct("customer_id").cast("bigint").alias("customer_count"),
        F.avg(F.col("days_between_orders").cast("double")).alias("avg_days_between_orders"),
    )
    return with_purchase_shares(agg, by)


def with_purchase_shares(pairs: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Add each pair's share of all next purchases after its previous SKU."""
    total = F.sum("transition_count").over(Window.partitionBy(*by, "previous_product_sku"))
    return pairs.withColumn(
        "pct_of_previous_product_next_purchases",
        F.round(F.col("transition_count").cast("double") / total.cast("double"), 4),
    )


FUNNEL_COLUMNS = [
    "previous_product_sku", "previous_product_name", "previous_product_type",
    "next_product_sku", "next_product_name", "next_product_type", "transition_count",
    "customer_count", "avg_days_between_orders", "pct_of_previous_product_next_purchases",
]


def product_funnel_from(transitions: DataFrame, products: DataFrame) -> DataFrame:
    return with_product_names(funnel_from(transitions), products).select(*FUNNEL_COLUMNS)


def product_funnel(raw: RawSources) -> DataFrame:
    products = staging.stg_products(raw.products)
    t = transitions_from(
        staging.orders_once(raw.orders, amounts=False), staging.items_once(raw.items), products
    )
    return product_funnel_from(t, products)


def transition_changes(
    past_orders: DataFrame, new_orders: DataFrame, past_items: DataFrame, new_items: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """What new orders and items change in the transitions of earlier ones.

    Args:
        past_orders, new_orders: staged orders, no id twice in both together.
        past_items, new_items: staged items of these orders, no id twice in both together.

    Returns the transitions that are new (columns as in `transitions_from`), and the pairs of
    orders that no longer follow each other because a new order came between them.  Only
    customers with a new order or a new product in an order are looked at, and of their
    baskets only those beside such an order.
    """
    known = basket_lines(past_items.join(new_items.select("order_id"), "order_id", "left_semi"), products)
    new_lines = stored(basket_lines(new_items, products).join(known, ["order_id", "sku"], "left_anti").select(
        "order_id", "sku"), "new-lines")
    orders = past_orders.unionByName(new_orders)
    changed = new_lines.select("order_id").union(new_orders.select("order_id"))
    customers = orders.join(changed, "order_id", "left_semi").select("customer_id").distinct()
    of_customers = stored(past_orders.withColumn("_new", F.lit(False)).unionByName(
        new_orders.withColumn("_new", F.lit(True))).join(customers, "customer_id", "left_semi"), "changed-histories")

    def follow(orders: DataFrame) -> DataFrame:
        numbered = number_customer_orders(orders).select(
            "customer_id", F.col("customer_order_number").alias("_n"), "order_id", "ordered_at", "order_date")
        following = numbered.select(
            "customer_id", (F.col("_n") - 1).alias("_n"), F.col("order_id").alias("next_order_id"),
            F.col("ordered_at").alias("next_ordered_at"), F.col("order_date").alias("_next_date"))
        return numbered.join(following, ["customer_id", "_n"]).select(
            "customer_id", F.col("order_id").alias("previous_order_id"), "next_order_id",
            F.col("ordered_at").alias("previous_ordered_at"), "next_ordered_at",
            days_between(F.col("_next_date"), F.col("order_date")).alias("days_between_orders"))

    pair = ["previous_order_id", "next_order_id"]
    before = follow(of_customers.where("not _new")).select(*pair, F.lit(True).alias("_known"))
    pairs = stored(follow(of_customers).join(before, pair, "full"), "order-pairs")
    parted = pairs.where("customer_id is null").select(*pair)

    # Baskets of the orders in a new pair, or in a pair with a new product in either order.
    fresh = new_lines.select("order_id").distinct()
    kept = pairs.where("customer_id is not null")
    to_read = kept.where("_known is null").select(F.explode(F.array(*pair)).alias("order_id")).union(
        kept.select(*pair, F.explode(F.array(*pair)).alias("order_id")).join(fresh, "order_id", "left_semi").select(
            F.explode(F.array(*pair)).alias("order_id")))
    lines = basket_lines(past_items.unionByName(new_items).join(to_read, "order_id", "left_semi"), products).join(
        new_lines.withColumn("_new", F.lit(True)), ["order_id", "sku"], "left").select(
        "order_id", "sku", F.coalesce("_new", F.lit(False)).alias("_new"))

    def side(name: str) -> DataFrame:
        return lines.select(F.col("order_id").alias(f"{name}_order_id"), F.col("sku").alias(f"{name}_product_sku"),
                            F.col("_new").alias(f"_{name}_new"))

    added = kept.join(side("previous"), "previous_order_id").join(side("next"), "next_order_id").where(
        "_known is null or _previous_new or _next_new")
    return added.select(
        "customer_id", *pair, "previous_ordered_at", "next_ordered_at", "days_between_orders",
        "previous_product_sku", "next_product_sku"), parted


PAIR_SUMS = ["transition_count", "customer_count", "days", "days_count"]


def changed_pair_sums(past: DataFrame, added: DataFrame, parted: DataFrame) -> DataFrame:
    """By how much added transitions and parted orders change each pair of SKUs.

    Returns previous_product_sku, next_product_sku, and changes of the transitions, the distinct
    customers, and the sum and number of known days between orders.
    """
    columns = ["customer_id", "previous_product_sku", "next_product_sku", "days_between_orders"]
    removed = past.join(parted, ["previous_order_id", "next_order_id"], "left_semi")
    keys = columns[:3]
    changes = stored(added.select(*columns, F.lit(1).alias("_change")).unionByName(
        removed.select(*columns, F.lit(-1).alias("_change"))).groupBy(*keys).agg(
        F.sum("_change").alias("transition_count"),
        F.sum(F.col("_change") * F.coalesce("days_between_orders", F.lit(0))).alias("days"),
        F.sum(F.when(F.col("days_between_orders").isNotNull(), F.col("_change")).otherwise(0)).alias("days_count")), "pair-changes")
    before = past.join(changes.select("customer_id").distinct(), "customer_id", "left_semi").groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_before"))
    had = F.coalesce("_before", F.lit(0))
    customers = (had + F.col("transition_count") > 0).cast("bigint") - (had > 0).cast("bigint")
    return changes.join(before, keys, "left").withColumn("customer_count", customers).groupBy(*keys[1:]).agg(
        *[F.sum(name).alias(name) for name in PAIR_SUMS])


def add_pair_sums(earlier: DataFrame, changes: DataFrame) -> DataFrame:
    """Running sums per pair of SKUs; pairs without a transition left are dropped."""
    return earlier.unionByName(changes).groupBy("previous_product_sku", "next_product_sku").agg(
        *[F.sum(name).alias(name) for name in PAIR_SUMS]).where("transition_count > 0")


def product_funnel_from_sums(sums: DataFrame, products: DataFrame) -> DataFrame:
    """The funnel from running sums per pair of SKUs."""
    pairs = with_purchase_shares(sums.withColumn(
        "avg_days_between_orders", F.try_divide(F.col("days").cast("double"), F.col("days_count").cast("double"))))
    return with_product_names(pairs, products).select(*FUNNEL_COLUMNS)


def product_purchase_paths(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Three-order paths (SKU in n, SKU in n+1, SKU in n+2) with counts and customers.

    Both joins are on (customer, order number), so every key pairs three bounded
    baskets; an empty basket at any step leaves no path through it.
    """
    baskets = sequenced_baskets(orders, items, products).select("customer_id", "n", "sku")
    first = baskets.select("customer_id", "n", F.col("sku").alias("first_sku"))
    second = baskets.select(
        "customer_id", (F.col("n") - 1).alias("n"), F.col("sku").alias("second_sku")
    )
    third = baskets.select(
        "customer_id", (F.col("n") - 2).alias("n"), F.col("sku").alias("third_sku")
    )
    paths = first.join(second, ["customer_id", "n"]).join(third, ["customer_id", "n"])
    return paths.groupBy("first_sku", "second_sku", "third_sku").agg(
        F.count(F.lit(1)).cast("bigint").alias("path_count"),
        F.countDistinct("customer_id").cast("bigint").alias("customer_count"),
    )
