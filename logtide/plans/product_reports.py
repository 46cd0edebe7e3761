"""Reports on the shop's products: abandoned carts, products bought together, and the way to a purchase.

Each function takes ``(spark, base_dir)`` with the ``commerce_messages`` table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import ADD_TO_CART, PAGE_VIEW, SALE
from ..operators.sessions import GapSessions
from .commerce import EVENTS_SQL, events
from .visit_reports import _numbered_visits

POSITION = ("partition", "offset")
# Products of one visitor that are paired with all of that visitor's products in one task.
BASKET_PART = 500


def _place():
    """An event's place in its visitor's history."""
    return F.struct("timestamp", *POSITION)


def abandoned_carts(spark: SparkSession, base_dir: str, gap: int | str = "30 minutes") -> DataFrame:
    """Products put in the cart in a session, and not bought later in it.

    One row per session and product: how many times it was added after its last sale, and when last.
    """
    model = GapSessions(events(spark, base_dir), "visitor", "timestamp", POSITION, gap)
    starts = model.link_buckets(model.bucket_summary()).select("visitor", "_bucket", "session_start")
    actions = model.bucketed().where(F.col("action").isin(ADD_TO_CART, SALE))
    of_session = actions.join(starts, ["visitor", "_bucket"])
    keys = ["visitor", "session_start", "product"]
    last_sales = of_session.where(F.col("action") == SALE).groupBy(*keys).agg(F.max(_place()).alias("last_sale"))
    left = of_session.where(F.col("action") == ADD_TO_CART).join(last_sales, keys, "left").where(
        F.col("last_sale").isNull() | (_place() > F.col("last_sale"))
    )
    return left.groupBy(*keys).agg(F.count(F.lit(1)).alias("cart_adds"), F.max("timestamp").alias("last_added"))


def products_also_bought(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many visitors bought both products of each pair, and how far that exceeds chance.

    A visitor's products are paired in parts of about ``BASKET_PART``, so that
    the pairs of one who bought very many are made by many tasks; pairs are
    counted before they are shuffled.
    """
    bought = events(spark, base_dir).where(F.col("action") == SALE).select("visitor", "product").distinct()
    parts = (1 + F.floor(F.col("products") / BASKET_PART)).cast("int")
    sizes = bought.groupBy("visitor").agg(F.count(F.lit(1)).alias("products"))
    baskets = bought.join(sizes, "visitor").withColumn("parts", parts)
    one = baskets.select("visitor", F.col("product").alias("product_a"), F.pmod(F.hash("product"), "parts").alias("part"))
    other = baskets.select(
        "visitor", F.col("product").alias("product_b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    )
    pairs = one.join(other, ["visitor", "part"]).where("product_a < product_b")
    both = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("buyers_both"))
    buyers = bought.groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    counted = both.join(buyers.select(F.col("product").alias("product_a"), F.col("n").alias("buyers_a")), "product_a").join(
        buyers.select(F.col("product").alias("product_b"), F.col("n").alias("buyers_b")), "product_b"
    )
    everyone = sizes.agg(F.count(F.lit(1)).alias("everyone"))
    lift = F.col("buyers_both") * F.col("everyone") / (F.col("buyers_a") * F.col("buyers_b"))
    return counted.join(F.broadcast(everyone)).select(
        "product_a", "product_b", "buyers_a", "buyers_b", "buyers_both", lift.alias("lift")
    )


def product_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per viewed product: visitors who saw it, then put it in the cart, then bought it."""
    keys, e = ["visitor", "product"], events(spark, base_dir)
    place = lambda action: F.when(F.col("action") == action, _place())
    steps = e.groupBy(*keys).agg(
        F.min(place(PAGE_VIEW)).alias("seen"), F.max(place(ADD_TO_CART)).alias("added"), F.max(place(SALE)).alias("bought")
    ).where("seen IS NOT NULL")
    between = (
        e.where(F.col("action") == ADD_TO_CART)
        .join(steps.where("bought > seen"), keys)
        .where((_place() > F.col("seen")) & (_place() < F.col("bought")))
        .select(*keys, F.lit(True).alias("buyer"))
        .distinct()
    )
    counts = steps.join(between, keys, "left").groupBy("product").agg(
        F.count(F.lit(1)).alias("viewers"), F.count_if(F.col("added") > F.col("seen")).alias("adders"), F.count("buyer").alias("buyers")
    )
    return counts.withColumn("buyer_share", F.col("buyers") / F.col("viewers"))


# --- reference SQL (DuckDB) -----------------------------------------------------------------

ABANDONED_CARTS_SQL = EVENTS_SQL + _numbered_visits("ev") + """
, timed AS (SELECT *, min("timestamp") OVER (PARTITION BY visitor, _visit) AS session_start FROM visits)
SELECT visitor, session_start, product, count(*) AS cart_adds, max("timestamp") AS last_added
FROM timed a WHERE action = 'add_to_cart' AND NOT EXISTS (
  SELECT 1 FROM timed s WHERE s.action = 'sale' AND s.visitor = a.visitor AND s._visit = a._visit AND s.product = a.product
  AND (s._us, s.partition, s."offset") > (a._us, a.partition, a."offset"))
GROUP BY visitor, session_start, product"""

PRODUCTS_ALSO_BOUGHT_SQL = EVENTS_SQL + """
, bought AS (SELECT DISTINCT visitor, product FROM ev WHERE action = 'sale')
, buyers AS (SELECT product, count(*) AS n FROM bought GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, any_value(x.n) AS buyers_a, any_value(y.n) AS buyers_b,
  count(*) AS buyers_both,
  count(*) * (SELECT count(DISTINCT visitor) FROM bought) / (any_value(x.n) * any_value(y.n)) AS lift
FROM bought a JOIN bought b ON a.visitor = b.visitor AND a.product < b.product
JOIN buyers x ON x.product = a.product JOIN buyers y ON y.product = b.product
GROUP BY a.product, b.product"""

PRODUCT_FUNNEL_SQL = EVENTS_SQL + """
, e AS (SELECT visitor, product, action, (_us, partition, "offset") AS place FROM ev)
, seen AS (SELECT visitor, product, min(place) AS place FROM e WHERE action = 'page_view' GROUP BY ALL)
, added AS (SELECT visitor, product, min(e.place) AS place FROM e JOIN seen s USING (visitor, product)
            WHERE action = 'add_to_cart' AND e.place > s.place GROUP BY ALL)
, bought AS (SELECT DISTINCT visitor, product FROM e JOIN added a USING (visitor, product)
             WHERE action = 'sale' AND e.place > a.place)
SELECT product, count(*) AS viewers, count(a.place) AS adders, count(b.visitor) AS buyers, count(b.visitor) / count(*) AS buyer_share
FROM seen LEFT JOIN added a USING (visitor, product) LEFT JOIN bought b USING (visitor, product) GROUP BY product"""
