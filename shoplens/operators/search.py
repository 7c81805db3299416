"""Filter, sort and page over the shop's entities.

A search is a list of filter items ``(field, operator, value)`` joined by
one AND or OR, an optional multi-key sort and a zero-based page.  Fields
may follow to-one relations with ``__`` (``order__customer__email``); each
relation prefix becomes one left join, so OR across relations keeps rows
whose related row is missing.  Items with an unknown field, an unmapped
operator or a missing value are skipped; with no usable item every row
matches.  Values arrive as text and are read as the column's type; a value
that cannot be read matches nothing.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens.functions.expressions import contains_ci, endswith_ci, startswith_ci
from shoplens.sources.tables import Shop

# Entities a search can start from.
SEARCHABLE = ("products", "categories", "characteristics", "customers", "orders", "returns")

# To-one relations: entity -> relation name -> (target entity, foreign-key column).
RELATIONS: dict[str, dict[str, tuple[str, str]]] = {
    "products": {"category": ("categories", "category_id")},
    "product_values": {"product": ("products", "product_id"),
                       "characteristic": ("characteristics", "characteristic_id")},
    "orders": {"customer": ("customers", "customer_id"), "manager": ("managers", "manager_id")},
    "order_items": {"order": ("orders", "order_id"), "product": ("products", "product_id")},
    "returns": {"order": ("orders", "order_id"), "order_item": ("order_items", "order_item_id")},
}

# Operator spellings accepted in filter items, mapped to one canonical name.
OPERATOR_SPELLINGS = {
    "=": "eq", "equals": "eq", "is": "eq",
    "!=": "ne", "not": "ne",
    ">": "gt", ">=": "ge", "<": "lt", "<=": "le",
    "after": "gt", "before": "lt",
    "contains": "contains", "startsWith": "startswith", "endsWith": "endswith",
    "isEmpty": "isnull", "isNotEmpty": "notnull",
    "isAnyOf": "in",
    "between": "between",
}


@dataclass(frozen=True)
class FilterItem:
    field: str
    operator: str
    value: str | Sequence[str] | None = None


@dataclass(frozen=True)
class SortItem:
    field: str
    sort: str = "asc"


@dataclass(frozen=True)
class SearchResult:
    """One page of matches, the one-row unpaged count, and all matches (lazy)."""

    page: DataFrame
    count: DataFrame
    matches: DataFrame

    def page_with_count(self, name: str = "matches") -> DataFrame:
        """The page with the unpaged count on every row (a scalar subquery)."""
        return self.page.withColumn(name, self.count.select(F.col("count")).scalar())


def _typed(value: str, dtype: T.DataType) -> Column:
    lit = F.lit(value)
    if isinstance(dtype, T.StringType):
        return lit
    return lit.try_cast(dtype)


def item_predicate(col: Column, dtype: T.DataType, operator: str, value) -> Column | None:
    """The predicate of one filter item on ``col``, or None if the item is unusable."""
    op = OPERATOR_SPELLINGS.get(operator)
    if op is None:
        return None
    if op == "isnull":
        return col.isNull()
    if op == "notnull":
        return col.isNotNull()
    if value is None:
        return None
    if op == "in":
        values = [value] if isinstance(value, str) else list(value)
        typed = [_typed(v, dtype) for v in values if v is not None]
        return col.isin(*typed) if typed else F.lit(False)
    if op == "between":
        if isinstance(value, str) or len(value) != 2:
            return None
        lo, hi = (_typed(v, dtype) for v in value)
        return F.when(lo.isNull() | hi.isNull(), F.lit(False)).otherwise(col.between(lo, hi))
    if isinstance(value, (list, tuple)):
        return None
    if op in ("contains", "startswith", "endswith"):
        fn = {"contains": contains_ci, "startswith": startswith_ci, "endswith": endswith_ci}[op]
        return fn(col, value)
    typed = _typed(value, dtype)
    compare = {
        "eq": lambda: col == typed,
        "ne": lambda: ~col.eqNullSafe(typed),
        "gt": lambda: col > typed, "ge": lambda: col >= typed,
        "lt": lambda: col < typed, "le": lambda: col <= typed,
    }[op]()
    return F.when(typed.isNull(), F.lit(False)).otherwise(compare)


def _entity(shop: Shop, entity: str) -> DataFrame:
    return shop.tables()[entity]


def filter_rows(shop: Shop, entity: str, items: Iterable[FilterItem] = (),
                logic: str = "and") -> DataFrame:
    """Rows of ``entity`` matching the filter items, with the entity's own columns."""
    base = _entity(shop, entity)
    base_cols = base.columns
    dtypes = {f.name: f.dataType for f in base.schema.fields}
    df = base
    joined: set[str] = set()
    preds: list[Column] = []
    for item in items:
        parts = item.field.split("__")
        if len(parts) == 1:
            if item.field not in dtypes:
                continue
            col, dtype = F.col(item.field), dtypes[item.field]
        else:
            current, prefix, ok = entity, "", True
            for seg in parts[:-1]:
                rel = RELATIONS.get(current, {}).get(seg)
                if rel is None:
                    ok = False
                    break
                target, fk = rel
                alias = f"{prefix}__{seg}" if prefix else f"__{seg}"
                if alias not in joined:
                    tdf = _entity(shop, target)
                    fk_col = F.col(f"{prefix}__{fk}") if prefix else F.col(fk)
                    renamed = tdf.select(*[F.col(c).alias(f"{alias}__{c}") for c in tdf.columns])
                    df = df.join(renamed, fk_col == F.col(f"{alias}__id"), "left")
                    joined.add(alias)
                current, prefix = target, alias
            if not ok:
                continue
            target_types = {f.name: f.dataType for f in _entity(shop, current).schema.fields}
            if parts[-1] not in target_types:
                continue
            col, dtype = F.col(f"{prefix}__{parts[-1]}"), target_types[parts[-1]]
        pred = item_predicate(col, dtype, item.operator, item.value)
        if pred is not None:
            preds.append(pred)
    if preds:
        combine = (lambda a, b: a | b) if logic.lower() == "or" else (lambda a, b: a & b)
        df = df.where(reduce(combine, preds))
    return df.select(*base_cols)


def sort_columns(df: DataFrame, sort: Iterable[SortItem] = ()) -> list[Column]:
    """Sort keys: NULLs lowest, unknown fields and relation paths skipped, ``id`` last."""
    cols = set(df.columns)
    order = []
    for item in sort:
        if item.field not in cols:
            continue
        c = F.col(item.field)
        order.append(c.desc_nulls_last() if item.sort.lower() == "desc" else c.asc_nulls_first())
    if "id" in cols:
        order.append(F.col("id").asc())
    return order


def paginate(df: DataFrame, order: list[Column], page: int, page_size: int) -> DataFrame:
    """Rows ``page*page_size`` to ``(page+1)*page_size - 1`` under ``order``.

    Planned as a top-k with offset, so only ``(page+1)*page_size`` rows per
    partition travel to the final merge.
    """
    page = max(page, 0)
    return df.orderBy(*order).offset(page * page_size).limit(page_size)


def search(shop: Shop, entity: str, items: Iterable[FilterItem] = (), logic: str = "and",
           sort: Iterable[SortItem] = (), page: int = 0, page_size: int = 10) -> SearchResult:
    """Filter, sort and page one entity; the count ignores paging."""
    if entity not in SEARCHABLE:
        raise ValueError(f"cannot search {entity!r}; choose one of {SEARCHABLE}")
    matched = filter_rows(shop, entity, items, logic)
    page_df = paginate(matched, sort_columns(matched, sort), page, page_size)
    count = matched.agg(F.count(F.lit(1)).alias("count"))
    return SearchResult(page_df, count, matched)


def quick_search_products(shop: Shop, anything: str = "", page: int = 0,
                          ignore_case: bool = False) -> SearchResult:
    """Model contains the term (case kept unless ``ignore_case``) or manufacturer starts with it."""
    model = contains_ci(F.col("model"), anything) if ignore_case else F.col("model").contains(anything)
    cond = model | startswith_ci(F.col("manufacturer"), anything)
    return _quick(shop.products, cond, page)


def quick_search_customers(shop: Shop, anything: str = "", page: int = 0) -> SearchResult:
    """First or last name contains the term, or email starts with it, ignoring case."""
    cond = (contains_ci(F.col("first_name"), anything) | contains_ci(F.col("last_name"), anything)
            | startswith_ci(F.col("email"), anything))
    return _quick(shop.customers, cond, page)


def quick_search_categories(shop: Shop, name: str = "", description: str = "",
                            page: int = 0) -> SearchResult:
    """Name or description starts with the given text, ignoring case."""
    cond = startswith_ci(F.col("name"), name) | startswith_ci(F.col("description"), description)
    return _quick(shop.categories, cond, page)


def _quick(df: DataFrame, cond: Column, page: int, page_size: int = 50) -> SearchResult:
    matched = df.where(cond)
    return SearchResult(paginate(matched, [F.col("id").asc()], page, page_size),
                        matched.agg(F.count(F.lit(1)).alias("count")), matched)


def lookup_by_id(df: DataFrame, key: int) -> DataFrame:
    """Zero or one row by primary key; the predicate reaches the scan."""
    return df.where(F.col("id") == F.lit(key))


def lookup_by_ids(df: DataFrame, ids: Sequence[int] | DataFrame) -> DataFrame:
    """Rows whose id is in a set; repeated and unknown ids add nothing.

    A literal list becomes an ``IN`` pushed to the scan; a DataFrame of ids
    (column ``id``) becomes a left semi join.
    """
    if isinstance(ids, DataFrame):
        return df.join(ids.select("id"), "id", "left_semi")
    return df.where(F.col("id").isin(sorted(set(int(i) for i in ids))))


def products_in_category(shop: Shop, category_id: int, page: int = 0, limit: int = 50) -> DataFrame:
    """One page of a category's products in id order, without a total."""
    rows = shop.products.where(F.col("category_id") == F.lit(category_id))
    if limit <= 0:
        return rows.orderBy("id")
    return paginate(rows, [F.col("id").asc()], page, limit)


def public_order_columns(orders: DataFrame) -> DataFrame:
    """The order fields shown in documents: no customer or manager reference."""
    return orders.select("id", "status", "creation_time", "address", "type")


def public_product_columns(products: DataFrame) -> DataFrame:
    """The product fields shown in documents: no category reference."""
    return products.select("id", "model", "manufacturer", "price", "quantity", "per_order_limit",
                           "image_url", "warranty_days")


def sort_positions(df: DataFrame, sort: Iterable[SortItem]) -> DataFrame:
    """Every row's 1-based position under a multi-key sort (ties broken by id)."""
    from shoplens.functions.ranking import positions_by_sort

    return positions_by_sort(df, sort_columns(df, sort))


def numbered_page(page_df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number the rows of one page 1..n; a page is small, so one window suffices."""
    return page_df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


FILTER_RELATED_SQL = """
SELECT r.id FROM shop_returns r
LEFT JOIN shop_orders o ON o.id = r.order_id
LEFT JOIN shop_customers c ON c.id = o.customer_id
WHERE upper(c.email) LIKE 'ADA.%' OR r.quantity > 3
"""

SEARCH_PRODUCTS_SQL = """
WITH m AS (SELECT id, model, manufacturer FROM shop_products
           WHERE contains(model, 'Nor') OR starts_with(upper(manufacturer), 'NOR'))
SELECT id, model, manufacturer, (SELECT COUNT(*) FROM m) AS matches FROM m ORDER BY id LIMIT 50
"""

SEARCH_CUSTOMERS_SQL = """
WITH m AS (SELECT id, first_name, last_name, email FROM shop_customers
           WHERE contains(upper(first_name), 'ADA') OR contains(upper(last_name), 'ADA')
              OR starts_with(upper(email), 'ADA'))
SELECT id, first_name, last_name, email, (SELECT COUNT(*) FROM m) AS matches FROM m ORDER BY id LIMIT 50
"""

SEARCH_CATEGORIES_SQL = """
WITH m AS (SELECT id, name, description FROM shop_categories
           WHERE starts_with(upper(name), 'KETT') OR starts_with(upper(description), ''))
SELECT id, name, description, (SELECT COUNT(*) FROM m) AS matches FROM m ORDER BY id LIMIT 50
"""

SORT_BY_PRICE_MODEL_SQL = """
SELECT id, ROW_NUMBER() OVER (ORDER BY price DESC NULLS LAST, model COLLATE "binary" ASC NULLS FIRST, id)
       AS position
FROM shop_products
"""

PAGINATE_ORDERS_SQL = """
SELECT id, status, creation_time, (SELECT COUNT(*) FROM shop_orders) AS total
FROM shop_orders ORDER BY id LIMIT 50 OFFSET 150
"""

LAST_ORDERS_PAGE_SQL = """
SELECT id, status, creation_time FROM shop_orders ORDER BY id LIMIT 50 OFFSET ((SELECT count(*) FROM shop_orders) // 50 - 1) * 50
"""

PRODUCTS_IN_CATEGORY_5_SQL = "SELECT id FROM shop_products WHERE category_id = 5"
PRODUCTS_NOT_IN_CATEGORY_5_SQL = "SELECT id FROM shop_products WHERE category_id IS DISTINCT FROM 5"
PRODUCTS_PRICED_FROM_100_SQL = "SELECT id FROM shop_products WHERE price >= 100"
ORDERS_AFTER_JUNE_2026_SQL = "SELECT id FROM shop_orders WHERE creation_time > TIMESTAMP '2026-06-01 00:00:00'"
CUSTOMERS_NAMED_VAN_SQL = "SELECT id FROM shop_customers WHERE contains(upper(last_name), 'VAN')"
PRODUCTS_WITHOUT_IMAGE_SQL = "SELECT id FROM shop_products WHERE image_url IS NULL"
ORDERS_COMPLETED_OR_CANCELLED_SQL = "SELECT id FROM shop_orders WHERE status IN ('completed', 'cancelled')"
PRODUCT_17_SQL = "SELECT * FROM shop_products WHERE id = 17"
CATEGORIES_BY_IDS_SQL = "SELECT id, name, description FROM shop_categories WHERE id IN (3, 5, 48, 999)"
CATEGORY_5_SECOND_PAGE_SQL = """
SELECT id, model, manufacturer, price FROM shop_products WHERE category_id = 5 ORDER BY id LIMIT 50 OFFSET 50
"""
ORDER_PUBLIC_COLUMNS_SQL = "SELECT id, status, creation_time, address, type FROM shop_orders"
