"""Further marketplace analyses: sellers, customers, delivery, payments and reviews.

All are built from built-in aggregates, joins and windows.  Windows are only
used where their partitions are bounded (per seller and hour, per week), and
per-key statistics rely on partial aggregation before each shuffle so that a
seller or product holding a large share of all lines never lands whole in
one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.columns import calendar_days, money, money_sum, revenue

CATEGORY = "product_category_name_english"
PURCHASE = "order_purchase_timestamp"
DELIVERED = "order_delivered_customer_date"
QUANTILE_ACCURACY = 10000   # rank error of approximate quantiles: 1 / accuracy
DISTINCT_RSD = 0.01         # relative standard deviation of approximate distinct counts
TOP_WORDS = 100
RECONCILE_TOLERANCE = "0.01"  # payments may differ from items by this much
EXACT = "decimal(28,10)"    # amounts with fractions of a cent
WINDOW_DAYS = 90            # how far back a seller's recent delay rate looks
# A word is a maximal run of Unicode letters.
WORD = r"\p{L}+"


def _delivery_days() -> Column:
    return calendar_days(PURCHASE, DELIVERED)


def seller_scorecard(fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """One row per seller: place, volume, revenue, delivery speed, lateness and rating."""
    per_seller = fact.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("order_id").alias("orders"),
        money_sum(revenue()).alias("revenue"),
        F.avg(_delivery_days()).alias("avg_delivery_days"),
        F.avg("is_delayed").cast("double").alias("delay_rate"),
        F.avg("review_score").cast("double").alias("avg_rating"))
    places = sellers.select("seller_id", "seller_city", "seller_state").dropDuplicates(["seller_id"])
    return per_seller.join(places, "seller_id", "left").select(
        "seller_id", "seller_city", "seller_state", "lines", "orders", "revenue",
        "avg_delivery_days", "delay_rate", "avg_rating")


def state_delivery_performance(fact: DataFrame) -> DataFrame:
    """Per customer state: lines, delivered lines, mean delivery days and late share of delivered lines."""
    delivered = F.col(DELIVERED).isNotNull()
    return fact.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(delivered).alias("delivered_lines"),
        F.avg(_delivery_days()).alias("avg_delivery_days"),
        F.avg(F.when(delivered, F.col("is_delayed"))).cast("double").alias("late_share"))


def monthly_delay_rate(fact: DataFrame) -> DataFrame:
    """Per purchase month: lines, late lines and their share."""
    ts = F.col(PURCHASE)
    return (fact.groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("is_delayed") == 1).alias("delayed_lines"))
            .withColumn("delay_rate", (F.col("delayed_lines") / F.col("lines")).cast("double")))


def category_month_rollup(fact: DataFrame) -> DataFrame:
    """Revenue by category and 'YYYY-MM' month, with category subtotals and a grand total."""
    keyed = fact.withColumn("ym", F.date_format(PURCHASE, "yyyy-MM"))
    rolled = keyed.rollup(CATEGORY, "ym").agg(
        money_sum(revenue()).alias("revenue"), F.count(F.lit(1)).alias("lines"),
        F.grouping_id().alias("_level"))
    level = F.when(F.col("_level") == 0, "month").when(F.col("_level") == 1, "category").otherwise("total")
    return rolled.select(level.alias("level"), CATEGORY, "ym", "revenue", "lines")


def _orders_with_people(orders: DataFrame, customers: DataFrame, how: str) -> DataFrame:
    """Orders with the person behind each customer id.

    Repeated order rows are kept: every consumer counts distinct ids or takes
    minima and maxima, which copies do not change, so no de-duplicating
    shuffle is spent on them.
    """
    people = customers.select("customer_id", "customer_unique_id").dropDuplicates(["customer_id"])
    return orders.select("order_id", "customer_id", PURCHASE).join(people, "customer_id", how)


def distinct_customers_by_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Exact distinct orders and people per purchase month."""
    ts = F.col(PURCHASE)
    return (_orders_with_people(orders, customers, "left")
            .groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.count_distinct("customer_unique_id").alias("customers")))


def approx_distinct_customers_by_month(orders: DataFrame, customers: DataFrame,
                                       rsd: float = DISTINCT_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct people per purchase month.

    Sketches merge independently of row order and partitioning, and each
    month's state is a few kilobytes however many people it holds.
    """
    ts = F.col(PURCHASE)
    return (_orders_with_people(orders, customers, "left")
            .groupBy(F.year(ts).alias("year"), F.month(ts).alias("month"))
            .agg(F.approx_count_distinct("customer_unique_id", rsd).cast("bigint").alias("customers_approx")))


def price_quantiles_by_category(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quartiles of item price per English category (rank error 1 / accuracy)."""
    q = F.percentile_approx("price", [0.25, 0.5, 0.75], accuracy)
    return (fact.groupBy(CATEGORY).agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
            .select(CATEGORY, "lines", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75")))


def median_delivery_days_by_city(fact: DataFrame) -> DataFrame:
    """Exact lower median of delivery days per seller city, over delivered lines.

    ``percentile_disc`` keeps a count per distinct value, and day counts take
    few distinct values, so the per-city state stays small.
    """
    delivered = fact.where(F.col(DELIVERED).isNotNull()).withColumn("days", _delivery_days())
    return delivered.groupBy("seller_city").agg(
        F.count(F.lit(1)).alias("delivered_lines"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("int").alias("median_days"))


def repeat_buyers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """People with two or more distinct orders, with first and last purchase."""
    return (_orders_with_people(orders, customers, "inner")
            .groupBy("customer_unique_id")
            .agg(F.count_distinct("order_id").alias("orders"),
                 F.min(PURCHASE).alias("first_purchase"), F.max(PURCHASE).alias("last_purchase"))
            .where(F.col("orders") >= 2))


def payment_reconciliation(orders: DataFrame, items: DataFrame, payments: DataFrame,
                           tolerance: str = RECONCILE_TOLERANCE) -> DataFrame:
    """Orders whose payments do not add up to item prices plus freight.

    Item lines count once per (order_id, order_item_id) and payments once per
    (order_id, payment_sequential).  Amounts are added as exact decimals, with
    fractions of a cent; null and NaN add nothing, and a line lacking its price
    or freight adds neither.  Returns orders with status ``no_items``,
    ``no_payment`` or ``mismatch``; matching orders are left out.
    """
    def total(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0).cast(EXACT))

    price, freight, value = (F.col(c).try_cast(EXACT) for c in ("price", "freight_value", "payment_value"))
    item_totals = (items.dropDuplicates(["order_id", "order_item_id"]).groupBy("order_id")
                   .agg(total(price + freight).alias("items_dec")))
    paid = (payments.dropDuplicates(["order_id", "payment_sequential"]).groupBy("order_id")
            .agg(total(value).alias("paid_dec"), F.count(F.lit(1)).alias("_payments")))
    item_seen = item_totals.withColumn("_items", F.lit(True))
    joined = (orders.select("order_id").distinct()
              .join(item_seen, "order_id", "left").join(paid, "order_id", "left"))
    status = (F.when(F.col("_items").isNull(), "no_items")
              .when(F.col("_payments").isNull(), "no_payment")
              .when(F.abs(F.col("paid_dec") - F.col("items_dec")) > F.lit(tolerance).cast(EXACT), "mismatch")
              .otherwise("match"))
    return (joined.select("order_id", F.col("items_dec").cast("double").alias("items_total"),
                          F.col("paid_dec").cast("double").alias("paid_total"), status.alias("status"))
            .where(F.col("status") != "match"))


def review_response_times(reviews: DataFrame) -> DataFrame:
    """Per review score: reviews, answered reviews and mean hours to answer.

    The wall-clock difference of two zone-less times is taken as an interval,
    so daylight-saving changes of the session's time zone never enter it.
    """
    elapsed = F.col("review_answer_timestamp") - F.col("review_creation_date")
    hours = elapsed.cast("interval second").cast("decimal(30,6)").cast("double") / 3600
    return reviews.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("review_answer_timestamp").alias("answered"),
        F.avg(hours).alias("avg_answer_hours"))


def seller_delay_rate_asof(fact: DataFrame) -> DataFrame:
    """Each line's seller delay rate over that seller's strictly earlier purchases.

    A point-in-time join computed as two-level prefix sums: line counts are
    first reduced to one row per (seller, purchase time); running totals are
    taken within each (seller, purchase hour) and offset by the running
    totals of the seller's earlier hours.  A window holds at most one
    seller-hour of distinct times, or one row per hour of one seller's
    history, so a seller with a large share of all lines is still spread over
    many tasks.
    """
    ts = F.col(PURCHASE)
    per_time = (fact.groupBy("seller_id", PURCHASE)
                .agg(F.count(F.lit(1)).alias("n"), F.sum("is_delayed").alias("d"))
                .withColumn("hour", F.date_trunc("hour", PURCHASE)))
    earlier_in_hour = Window.partitionBy("seller_id", "hour").orderBy(ts) \
        .rowsBetween(Window.unboundedPreceding, -1)
    within = per_time.select(
        "seller_id", PURCHASE, "hour",
        F.coalesce(F.sum("n").over(earlier_in_hour), F.lit(0)).alias("n_hour"),
        F.coalesce(F.sum("d").over(earlier_in_hour), F.lit(0)).alias("d_hour"))
    earlier_hours = Window.partitionBy("seller_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (per_time.groupBy("seller_id", "hour").agg(F.sum("n").alias("n"), F.sum("d").alias("d"))
             .select("seller_id", "hour",
                     F.coalesce(F.sum("n").over(earlier_hours), F.lit(0)).alias("n_before"),
                     F.coalesce(F.sum("d").over(earlier_hours), F.lit(0)).alias("d_before")))
    prior = within.join(hours, ["seller_id", "hour"]).select(
        "seller_id", PURCHASE,
        (F.col("n_hour") + F.col("n_before")).alias("prior_lines"),
        (F.col("d_hour") + F.col("d_before")).alias("prior_delayed"))
    return (fact.select("order_id", "product_id", "seller_id", PURCHASE)
            .join(prior, ["seller_id", PURCHASE], "left")
            .select("order_id", "product_id", "seller_id",
                    F.coalesce("prior_lines", F.lit(0)).cast("bigint").alias("prior_lines"),
                    F.when(F.col("prior_lines") > 0,
                           F.col("prior_delayed") / F.col("prior_lines")).cast("double").alias("prior_delay_rate")))


def earlier_totals(events: DataFrame, key: str, time: str, values: list[str]) -> DataFrame:
    """Sums of ``values`` over the strictly earlier events of the same key, per distinct (key, time).

    Running totals in two levels: inside each day, then over the totals of
    earlier days.  A window holds one key's distinct times of one day, or one
    row per day of its history, so a key with a large share of all events is
    spread over many tasks.
    """
    day = F.to_date(time).alias("_day")
    per_time = events.groupBy(key, time).agg(*[F.sum(v).alias(v) for v in values]).withColumn("_day", day)

    def before(window) -> list[Column]:
        rows = window.rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(F.sum(v).over(rows), F.lit(0)) for v in values]

    in_day = before(Window.partitionBy(key, "_day").orderBy(time))
    in_past = before(Window.partitionBy(key).orderBy("_day"))
    within = per_time.select(key, time, "_day", *[x.alias(v) for x, v in zip(in_day, values, strict=True)])
    past = (per_time.groupBy(key, "_day").agg(*[F.sum(v).alias(v) for v in values])
            .select(key, "_day", *[x.alias(f"_{v}") for x, v in zip(in_past, values, strict=True)]))
    return within.join(past, [key, "_day"]).select(key, time, *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values])


def seller_delay_rate_asof_window(fact: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Each line's seller delay rate over the ``days`` before its purchase, the purchase time itself excluded.

    The window's counts are the difference of two running totals: up to the
    purchase, and up to the window's first moment.  That moment is rarely a
    purchase itself, so it is added to the seller's history as an empty event.
    """
    lines = fact.groupBy("seller_id", PURCHASE).agg(F.count(F.lit(1)).alias("n"), F.sum("is_delayed").alias("d"))
    start = F.col(PURCHASE) - F.make_dt_interval(F.lit(days))
    empty = F.lit(0).cast("bigint")
    starts = lines.select("seller_id", start.alias(PURCHASE), empty.alias("n"), empty.alias("d"))
    totals = earlier_totals(lines.unionByName(starts), "seller_id", PURCHASE, ["n", "d"])
    upto = totals.select("seller_id", F.col(PURCHASE).alias("_start"), F.col("n").alias("n0"), F.col("d").alias("d0"))
    recent = (lines.select("seller_id", PURCHASE, start.alias("_start")).join(totals, ["seller_id", PURCHASE])
              .join(upto, ["seller_id", "_start"])
              .select("seller_id", PURCHASE, (F.col("n") - F.col("n0")).alias("n"), (F.col("d") - F.col("d0")).alias("d")))
    return (fact.select("order_id", "product_id", "seller_id", PURCHASE).join(recent, ["seller_id", PURCHASE], "left")
            .select("order_id", "product_id", "seller_id", F.coalesce("n", empty).alias("prior_lines_90d"),
                    F.when(F.col("n") > 0, F.col("d") / F.col("n")).alias("prior_delay_rate_90d")))


def weekly_on_time_rolling(fact: DataFrame) -> DataFrame:
    """Weekly on-time share of delivered lines and the same share over four calendar weeks.

    The rolling window runs over the weekly table, one row per week, so the
    un-partitioned window holds a few hundred rows at most.
    """
    weekly = (fact.where(F.col(DELIVERED).isNotNull())
              .groupBy(F.date_trunc("week", PURCHASE).cast("date").alias("week"))
              .agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("is_delayed") == 0).alias("on_time")))
    four_weeks = Window.orderBy(F.unix_date("week")).rangeBetween(-21, 0)
    return weekly.select(
        "week", "lines",
        (F.col("on_time") / F.col("lines")).cast("double").alias("on_time_rate"),
        (F.sum("on_time").over(four_weeks) / F.sum("lines").over(four_weeks)).cast("double").alias("rolling_4w"))


def customer_lifetime_value(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Per person across all their customer ids: orders, lines, revenue and activity span.

    Lines are first reduced to one row per customer id (each order has one
    customer id, so distinct orders add up), then joined to the people, so
    no customer id with very many lines reaches the join.
    """
    per_customer = fact.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum(money(revenue())).alias("revenue"),
        F.min(PURCHASE).alias("first_purchase"),
        F.max(PURCHASE).alias("last_purchase"))
    people = customers.select("customer_id", "customer_unique_id").dropDuplicates(["customer_id"])
    return (per_customer.join(people, "customer_id", "inner").groupBy("customer_unique_id").agg(
        F.sum("orders").alias("orders"),
        F.sum("lines").alias("lines"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase")))


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """Distinct orders per status, those with a delivery, and the share of all orders."""
    per_status = (orders.dropDuplicates(["order_id"]).groupBy("order_status")
                  .agg(F.count(F.lit(1)).alias("orders"), F.count(DELIVERED).alias("with_delivery")))
    return per_status.withColumn(
        "share", (F.col("orders") / F.sum("orders").over(Window.partitionBy())).cast("double"))


def review_word_counts(reviews: DataFrame, n: int = TOP_WORDS) -> DataFrame:
    """The ``n`` most frequent lower-cased words of review messages, ties by word.

    Words are extracted once per message and lower-cased one by one.  Counts
    are first combined per (word, message), map-side within each message's
    task, and then per word, so a very common word or a very long message
    never moves more than one row per message and word.
    """
    messages = reviews.where(F.col("review_comment_message").isNotNull()).select(
        F.monotonically_increasing_id().alias("message"), "review_comment_message")
    words = messages.select(
        "message", F.explode(F.regexp_extract_all("review_comment_message", F.lit(WORD), 0)).alias("word"))
    per_message = (words.groupBy(F.lower("word").alias("word"), "message")
                   .agg(F.count(F.lit(1)).alias("times")))
    counts = per_message.groupBy("word").agg(F.sum("times").alias("occurrences"),
                                             F.count(F.lit(1)).alias("reviews"))
    return counts.orderBy(F.col("occurrences").desc(), F.col("word").asc()).limit(n)


def delivery_time_estimate_error(fact: DataFrame, sellers: DataFrame) -> DataFrame:
    """Per seller state: delivered lines, mean days early (negative when late) and late lines.

    Delivered lines are reduced to one row per seller before the seller
    states are joined, so a seller with a large share of all lines never
    reaches the join with more than one row.
    """
    per_seller = (fact.where(F.col(DELIVERED).isNotNull()).groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(calendar_days(DELIVERED, "order_estimated_delivery_date")).alias("error_days"),
        F.count(calendar_days(DELIVERED, "order_estimated_delivery_date")).alias("dated"),
        F.count_if(F.col("is_delayed") == 1).alias("late")))
    states = sellers.select("seller_id", "seller_state").dropDuplicates(["seller_id"])
    return (per_seller.join(states, "seller_id", "left").groupBy("seller_state").agg(
        F.sum("lines").alias("delivered_lines"),
        (F.sum("error_days") / F.sum("dated")).cast("double").alias("avg_error_days"),
        F.sum("late").alias("late_lines")))


def freight_share_by_state(fact: DataFrame) -> DataFrame:
    """Per customer state: lines, freight total, revenue total and freight's share of revenue.

    Lines with a null price or freight are left out of both totals so the
    share compares like with like.
    """
    both = F.col("price").isNotNull() & F.col("freight_value").isNotNull()
    per_state = fact.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.when(both, money("freight_value"))).alias("_freight"),
        F.sum(F.when(both, money(revenue()))).alias("_revenue"))
    return per_state.select(
        "customer_state", "lines",
        F.col("_freight").cast("double").alias("freight"),
        F.col("_revenue").cast("double").alias("revenue"),
        F.try_divide(F.col("_freight").cast("double"), F.col("_revenue").cast("double")).alias("freight_share"))


def payment_installments_summary(payments: DataFrame) -> DataFrame:
    """Per payment type: distinct orders, payments, mean installments and value paid in instalments.

    Payments count once per (order_id, payment_sequential).
    """
    once = payments.dropDuplicates(["order_id", "payment_sequential"])
    split = F.col("payment_installments") > 1
    per_type = once.groupBy("payment_type").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("payments"),
        F.avg("payment_installments").alias("avg_installments"),
        F.sum(money("payment_value")).alias("_value"),
        F.sum(F.when(split, money("payment_value"))).alias("_split_value"))
    return per_type.select(
        "payment_type", "orders", "payments", "avg_installments",
        F.col("_value").cast("double").alias("total_value"),
        F.try_divide(F.coalesce(F.col("_split_value"), F.lit(0)).cast("double"),
                     F.col("_value").cast("double")).alias("installment_value_share"))


def category_delay_drift(fact: DataFrame) -> DataFrame:
    """Per English category and purchase month: lines, delay rate and its change from the prior month.

    The prior month is the category's previous month with lines; the lag runs
    over one category's months, a window of at most a few dozen rows.
    """
    ts = F.col(PURCHASE)
    monthly = (fact.groupBy(CATEGORY, F.year(ts).alias("year"), F.month(ts).alias("month"))
               .agg(F.count(F.lit(1)).alias("lines"), F.avg("is_delayed").cast("double").alias("delay_rate")))
    prior = Window.partitionBy(CATEGORY).orderBy("year", "month")
    return monthly.withColumn("change", F.col("delay_rate") - F.lag("delay_rate").over(prior))


def shipping_limit_breaches(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: item lines, lines handed to the carrier, and those handed over after their shipping limit.

    Item lines count once per (order_id, order_item_id) and are matched to
    their order (each order once); lines of unknown orders drop.  A line is
    handed over when its order has a carrier date, and breached when that
    date is later than the line's shipping limit.  The join runs before the
    per-seller aggregation on order_id, which no seller dominates.
    """
    lines = items.select("order_id", "order_item_id", "seller_id", "shipping_limit_date") \
        .dropDuplicates(["order_id", "order_item_id"])
    handoff = orders.select("order_id", "order_delivered_carrier_date").dropDuplicates(["order_id"])
    carrier = F.col("order_delivered_carrier_date")
    per_seller = lines.join(handoff, "order_id", "inner").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(carrier).alias("handed_lines"),
        F.count_if(carrier > F.col("shipping_limit_date")).alias("breached_lines"))
    return per_seller.withColumn(
        "breach_rate", F.try_divide(F.col("breached_lines").cast("double"), F.col("handed_lines")))
