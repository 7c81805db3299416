"""Order placement and returns as set-based jobs over request logs.

The shop handles one request at a time.  Here a whole log is one job: each
sequential rule is re-expressed as a closed form over the log in ``seq``
order, so the result equals a one-by-one replay:

* stock: a request for a product is granted ``min(want, max(0, stock -
  wanted_before))``, where ``wanted_before`` is the running sum of earlier
  wants for that product (partial fills make this exact);
* managers: a manager with load ``L`` offers slots ``L, L+1, ...``; the
  k-th accepted request takes the k-th smallest ``(level, manager id)`` slot;
* returns: the first valid request for a line wins.

Running sums and ranks use the bucketed helpers in
``shoplens.functions.ranking``, so a hot product or a long log is never
funnelled through one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplens.functions.ranking import DEFAULT_BUCKET_WIDTH, number_rows, running_sum_before
from shoplens.operators.stats import manager_load
from shoplens.session import stored
from shoplens.sources.tables import Shop, distinct_requests

ORDER_TYPES = ("shipping", "pickup")
CUSTOMER_KEY = ("first_name", "last_name", "email", "phone_number")
ADMIN, MANAGE_ORDERS = 1, 2


def order_request_reason(requests: DataFrame) -> Column:
    """The first failing order check, or NULL when the request is valid."""
    info = F.col("customer_info")
    bad_customer = info.isNull() | F.reduce(
        F.array(*[info[f].isNull() for f in CUSTOMER_KEY]), F.lit(False), lambda acc, x: acc | x)
    bad_qty = F.coalesce(F.exists(F.col("products"), lambda p: F.coalesce(p["quantity"], F.lit(0)) < 1),
                         F.lit(False))
    return (F.when(bad_customer, "bad_customer")
            .when(F.col("address").isNull(), "bad_address")
            .when(F.col("type").isNull() | ~F.col("type").isin(*ORDER_TYPES), "bad_type")
            .when(bad_qty, "bad_quantity"))


def checked_order_requests(log: DataFrame) -> DataFrame:
    """Distinct-seq order requests with ``reason`` (NULL when valid)."""
    reqs = distinct_requests(log)
    return reqs.withColumn("reason", order_request_reason(reqs))


def valid_order_requests(log: DataFrame) -> DataFrame:
    """Valid requests with ``k``, their 1-based rank in arrival order."""
    valid = checked_order_requests(log).where(F.col("reason").isNull()).drop("reason")
    return number_rows(valid, "seq", out="k")


def highest_id(table: DataFrame) -> Column:
    """The highest id of a stored table, 0 when it is empty, as a scalar."""
    return table.agg(F.coalesce(F.max("id"), F.lit(0)).alias("top")).select("top").scalar()


@dataclass(frozen=True)
class Carried:
    """What has to be known of all earlier orders to place the next ones.

    ``loads`` is the number of orders per manager; ``top`` the highest id of
    the orders, their lines and the customers.  Kept between runs, it spares
    them reading the order history.
    """

    loads: DataFrame
    top: dict[str, Column]

    @staticmethod
    def of(shop: Shop) -> Carried:
        return Carried(manager_load(shop), {t: highest_id(getattr(shop, t)) for t in ("orders", "order_items", "customers")})


def resolve_customers(shop: Shop, valid: DataFrame, top: Column | None = None) -> DataFrame:
    """Get-or-create on all four customer fields, compared exactly.

    One row per distinct set of values: the lowest stored id with those
    values, or a new id (above every stored id, in order of the first
    request carrying the values).  ``requests`` counts distinct seqs.
    ``top`` is the highest stored id, where it is known already.
    """
    keys = (valid.select("seq", *[F.col("customer_info")[f].alias(f) for f in CUSTOMER_KEY])
            .groupBy(*CUSTOMER_KEY)
            .agg(F.count(F.lit(1)).alias("requests"), F.min("seq").alias("first_seq")))
    known = shop.customers.groupBy(*CUSTOMER_KEY).agg(F.min("id").alias("customer_id"))
    resolved = keys.join(known, list(CUSTOMER_KEY), "left")
    fresh = number_rows(resolved.where(F.col("customer_id").isNull()), "first_seq", out="n")
    top = highest_id(shop.customers) if top is None else top
    fresh = fresh.select(*CUSTOMER_KEY, (top + F.col("n")).alias("new_id"))
    return (resolved.join(fresh, list(CUSTOMER_KEY), "left")
            .select(*CUSTOMER_KEY, "customer_id", F.col("customer_id").isNull().alias("is_new"),
                    F.coalesce("customer_id", "new_id").alias("resolved_id"),
                    F.col("requests").cast("long").alias("requests"), "first_seq"))


def _interval_table(loads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Slot intervals of the manager loads and the active managers of each interval.

    Interval ``j`` covers the levels from the j-th distinct load up to the
    next; inside it the same ``a`` managers are active, each offering one
    slot per level.  Both tables have at most (managers x distinct loads)
    rows and depend only on the manager dimension, never on the log.
    """
    levels = loads.groupBy(F.col("order_count").alias("v")).agg(F.count(F.lit(1)).alias("m"))
    # One row per distinct load level: small, so a global window is fine.
    by_level = Window.orderBy("v")
    intervals = (levels
                 .withColumn("j", F.row_number().over(by_level) - 1)
                 .withColumn("a", F.sum("m").over(by_level.rowsBetween(Window.unboundedPreceding, 0)))
                 .withColumn("v_next", F.lead("v").over(by_level))
                 .withColumn("slots", F.col("a") * (F.col("v_next") - F.col("v")))
                 .withColumn("start", F.coalesce(
                     F.sum("slots").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                 .select("j", "v", "a", "start",
                         (F.col("start") + F.col("slots")).alias("end")))
    first_j = loads.join(intervals.select(F.col("v").alias("order_count"), F.col("j").alias("j0")),
                         "order_count")
    last_j = intervals.agg(F.max("j").alias("jmax")).select("jmax").scalar()
    active = (first_j.select("manager_id", F.explode(F.sequence(F.col("j0"), last_j)).alias("j"))
              .withColumn("p", F.row_number().over(Window.partitionBy("j").orderBy("manager_id")) - 1))
    return intervals, active


def assign_managers(shop: Shop, valid: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH,
                    loads: DataFrame | None = None) -> DataFrame:
    """``(seq, manager_id)``: each valid request, in ``k`` order, to the least-loaded manager.

    Load counts stored orders of any status plus requests assigned earlier;
    ties go to the lowest manager id.  The interval holding slot ``k`` is
    found with an equi-join on buckets of ``k`` (a range join without a
    nested loop).  ``loads`` gives the managers' stored orders, where they are
    known already.
    """
    intervals, active = _interval_table(manager_load(shop) if loads is None else loads)
    n = valid.agg(F.coalesce(F.max("k"), F.lit(0)).alias("n")).select("n").scalar()
    hi = F.least(F.coalesce(F.col("end"), n), n)
    spans = (intervals.where(F.col("start") < n)
             .withColumn("bucket", F.explode(F.sequence(
                 F.floor(F.col("start") / bucket_width).cast("long"),
                 F.floor((hi - 1) / bucket_width).cast("long")))))
    located = (valid.select("seq", "k", F.floor((F.col("k") - 1) / bucket_width).cast("long").alias("bucket"))
               .join(spans, "bucket")
               .where((F.col("k") > F.col("start")) & (F.col("end").isNull() | (F.col("k") <= F.col("end"))))
               .withColumn("o", F.col("k") - F.col("start") - 1)
               .select("seq", "j", (F.col("o") % F.col("a")).alias("p")))
    return located.join(active, ["j", "p"]).select("seq", "manager_id")


def allocate_stock(shop: Shop, valid: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """``(seq, product_id, requested, want, granted)`` for valid requests, in arrival order.

    The last entry per product in a request counts; unknown products drop.
    ``want`` caps the request at a nonzero per-order limit; ``granted`` is
    what is left of the stock (negative stock counts as 0) after earlier
    wants, at most ``want``.
    """
    entries = (valid.select("seq", F.posexplode(F.coalesce("products", F.array())).alias("pos", "e"))
               .select("seq", "pos", F.col("e.id").alias("product_id"), F.col("e.quantity").alias("quantity"))
               .groupBy("seq", "product_id")
               .agg(F.max_by("quantity", "pos").alias("requested")))
    products = shop.products.select(F.col("id").alias("product_id"), F.col("quantity").alias("stock"),
                                    "per_order_limit")
    wants = (entries.join(products, "product_id")
             .withColumn("want", F.when(F.col("per_order_limit") != 0,
                                        F.least("requested", "per_order_limit")).otherwise(F.col("requested"))))
    before = running_sum_before(wants, "product_id", "seq", "want", "wanted_before", bucket_width)
    left = F.greatest(F.greatest(F.col("stock"), F.lit(0)) - F.col("wanted_before"), F.lit(0))
    return before.select("seq", "product_id", F.col("requested").cast("int").alias("requested"),
                         F.col("want").cast("int").alias("want"),
                         F.least(F.col("want"), left).cast("int").alias("granted"))


def decrement_stock(shop: Shop, grants: DataFrame) -> DataFrame:
    """``(id, quantity_before, units_granted, quantity_after)`` for every stored product."""
    units = grants.groupBy("product_id").agg(F.sum("granted").alias("units"))
    return (shop.products.join(units, F.col("id") == F.col("product_id"), "left")
            .select("id", F.col("quantity").alias("quantity_before"),
                    F.coalesce("units", F.lit(0)).cast("long").alias("units_granted"),
                    (F.col("quantity") - F.coalesce("units", F.lit(0))).cast("int").alias("quantity_after")))


@dataclass(frozen=True)
class PlacedOrders:
    """Everything one run of order placement produces (all lazy DataFrames).

    ``orders``, ``order_items`` and ``customers`` are the stored rows and the
    new ones together.
    """

    result: DataFrame
    orders: DataFrame
    order_items: DataFrame
    customers: DataFrame
    products: DataFrame
    rejects: DataFrame
    new_orders: DataFrame
    new_order_items: DataFrame
    new_customers: DataFrame
    loads: DataFrame


def place_orders(shop: Shop, log: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH,
                 carried: Carried | None = None) -> PlacedOrders:
    """Turn an order-request log into orders, lines, customers and stock.

    ``result`` has one row per distinct seq: ``accepted``, ``reason``,
    ``customer_id``, ``manager_id``, ``lines`` (positive grants) and
    ``units``.  New orders are ``processing`` and dated ``received_at``;
    lines copy the product's current price.  ``loads`` counts the managers'
    orders afterwards.  With ``carried``, stored orders and lines are not read.

    Checked requests, customers, orders and grants are stored, since several
    tables are built from each.
    """
    carried = carried or Carried.of(shop)
    checked = stored(checked_order_requests(log), "checked-requests")
    accepted = F.col("reason").isNull()
    valid = stored(number_rows(checked.where(accepted).drop("reason"), "seq", out="k", bucket_width=bucket_width), "valid-requests")
    resolved = stored(resolve_customers(shop, valid, carried.top["customers"]), "resolved-customers")
    info = [F.col("customer_info")[f].alias(f) for f in CUSTOMER_KEY]
    placed = stored(valid.select("seq", "k", "received_at", "address", "type", *info)
                    .join(resolved.select(*CUSTOMER_KEY, F.col("resolved_id").alias("customer_id")), list(CUSTOMER_KEY))
                    .join(assign_managers(shop, valid, bucket_width, carried.loads), "seq").drop(*CUSTOMER_KEY), "placed-requests")
    grants = stored(allocate_stock(shop, valid, bucket_width), "grants")

    per_request = grants.groupBy("seq").agg(
        F.count_if(F.col("granted") > 0).alias("lines"), F.sum("granted").alias("units"))
    result = (checked.select("seq", "reason")
              .join(placed.select("seq", "customer_id", "manager_id"), "seq", "left").join(per_request, "seq", "left")
              .select("seq", accepted.alias("accepted"), "reason", "customer_id", "manager_id",
                      F.when(accepted, F.coalesce("lines", F.lit(0))).cast("int").alias("lines"),
                      F.when(accepted, F.coalesce("units", F.lit(0))).cast("long").alias("units")))
    order_id = carried.top["orders"] + F.col("k")
    new_orders = placed.select(order_id.alias("id"), F.lit("processing").alias("status"), F.col("received_at").alias("creation_time"),
                               "address", "type", "customer_id", "manager_id")
    positive = (grants.where(F.col("granted") > 0)
                .join(placed.select("seq", "k"), "seq")
                .join(shop.products.select(F.col("id").alias("product_id"), "price"), "product_id"))
    new_lines = (number_rows(positive, "seq", out="n", tie_cols=("product_id",), bucket_width=bucket_width)
                 .select((carried.top["order_items"] + F.col("n")).alias("id"), order_id.alias("order_id"),
                         "product_id", F.col("granted").alias("quantity"), "price"))
    new_customers = resolved.where("is_new").select(F.col("resolved_id").alias("id"), *CUSTOMER_KEY)
    left = decrement_stock(shop, grants).select(F.col("id").alias("s_id"), "quantity_after")
    products = (shop.products.join(left, F.col("id") == F.col("s_id"), "left")
                .withColumn("quantity", F.coalesce("quantity_after", "quantity"))
                .select(*shop.products.columns))
    more = placed.groupBy("manager_id").agg(F.count(F.lit(1)).alias("more"))
    loads = carried.loads.join(more, "manager_id", "left").select(
        "manager_id", (F.col("order_count") + F.coalesce("more", F.lit(0))).alias("order_count"))
    return PlacedOrders(result=result,
                        orders=shop.orders.unionByName(new_orders),
                        order_items=shop.order_items.unionByName(new_lines),
                        customers=shop.customers.unionByName(new_customers),
                        products=products, rejects=checked.where(~accepted).select("seq", "received_at", "reason"),
                        new_orders=new_orders, new_order_items=new_lines, new_customers=new_customers, loads=loads)


# --- returns -------------------------------------------------------------------

@dataclass(frozen=True)
class RecordedReturns:
    result: DataFrame
    returns: DataFrame
    rejects: DataFrame
    new_returns: DataFrame


def record_returns(shop: Shop, log: DataFrame, bucket_width: int = DEFAULT_BUCKET_WIDTH,
                   top: Column | None = None) -> RecordedReturns:
    """Check return requests in seq order and append the accepted ones.

    Reasons, first failing: ``forbidden`` (unknown actor, or neither admin
    nor order rights), ``unknown_order``, ``unknown_item`` (no line of the
    product in the order; several lines mean the lowest id),
    ``bad_quantity`` (below 1 or above the line's), ``already_returned``
    (a stored return or an earlier accepted request for the line).
    Returned units are never put back in stock.  ``top`` is the highest
    stored return id, where it is known already.
    """
    reqs = stored(distinct_requests(log).withColumnRenamed("reason", "reason_text"), "return-requests")
    actors = shop.managers.select(F.col("id").alias("actor_id"), "permissions")
    orders = shop.orders.select(F.col("id").alias("order_id"), F.lit(True).alias("order_known"))
    lines = (shop.order_items.join(reqs.select("order_id").distinct(), "order_id", "left_semi")
             .groupBy("order_id", "product_id")
             .agg(F.min("id").alias("order_item_id"), F.min_by("quantity", "id").alias("line_quantity")))
    returned = (shop.returns.select(F.col("order_item_id").alias("r_line")).distinct()
                .withColumn("stored_return", F.lit(True)))
    joined = (reqs.join(actors, "actor_id", "left").join(orders, "order_id", "left")
              .join(lines, ["order_id", "product_id"], "left")
              .join(returned, F.col("order_item_id") == F.col("r_line"), "left"))
    allowed = F.coalesce((F.col("permissions").bitwiseAND(ADMIN | MANAGE_ORDERS)) != 0, F.lit(False))
    pre = (F.when(~allowed, "forbidden")
           .when(F.col("order_known").isNull(), "unknown_order")
           .when(F.col("order_item_id").isNull(), "unknown_item")
           .when((F.col("quantity") < 1) | (F.col("quantity") > F.col("line_quantity")), "bad_quantity")
           .when(F.col("stored_return").isNotNull(), "already_returned"))
    checked = stored(joined.withColumn("pre", pre), "checked-returns")
    first = (checked.where(F.col("pre").isNull()).groupBy(F.col("order_item_id").alias("w_line"))
             .agg(F.min("seq").alias("winner")))
    decided = (checked.join(first, F.col("order_item_id") == F.col("w_line"), "left")
               .withColumn("reason", F.when(F.col("pre").isNotNull(), F.col("pre"))
                           .when(F.col("seq") != F.col("winner"), F.lit("already_returned"))))
    accepted = F.col("reason").isNull()
    result = decided.select("seq", accepted.alias("accepted"), "reason",
                            F.when(accepted, F.col("order_item_id")).alias("order_item_id"),
                            F.when(accepted, F.col("quantity")).cast("int").alias("quantity"))
    top = highest_id(shop.returns) if top is None else top
    new = (number_rows(decided.where(accepted), "seq", out="n", bucket_width=bucket_width)
           .select((top + F.col("n")).alias("id"), F.lit("processing").alias("status"),
                   F.col("received_at").alias("creation_time"), "quantity",
                   F.col("reason_text").alias("reason"), "order_id", "order_item_id"))
    rejects = decided.where(~accepted).select("seq", "received_at", "reason")
    return RecordedReturns(result=result, returns=shop.returns.unionByName(new), rejects=rejects, new_returns=new)


def merge_duplicate_customers(shop: Shop) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Fold customers with identical four values into the lowest id.

    Returns ``(result, customers, orders)``: per stored customer its
    ``kept_id`` and the number of its orders moved; the customer snapshot
    without folded rows; the orders re-pointed to the kept id.
    """
    kept = shop.customers.groupBy(*CUSTOMER_KEY).agg(F.min("id").alias("kept_id"))
    cond = [shop.customers[f].eqNullSafe(kept[f]) for f in CUSTOMER_KEY]
    mapping = shop.customers.join(kept, cond).select(shop.customers["id"], "kept_id")
    moved = mapping.where(F.col("id") != F.col("kept_id"))
    counts = shop.orders.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    result = (mapping.join(counts, F.col("id") == F.col("customer_id"), "left")
              .select("id", "kept_id", F.when(F.col("id") != F.col("kept_id"), F.coalesce("n", F.lit(0)))
                      .otherwise(F.lit(0)).cast("long").alias("orders_moved")))
    customers = shop.customers.join(moved.select("id"), "id", "left_anti")
    orders = (shop.orders.join(moved.select(F.col("id").alias("m_id"), "kept_id"),
                               F.col("customer_id") == F.col("m_id"), "left")
              .withColumn("customer_id", F.coalesce("kept_id", "customer_id"))
              .select(*shop.orders.columns))
    return result, customers, orders
