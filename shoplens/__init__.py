"""shoplens: retail back-office analytics on Spark.

Products, customers, orders and returns are read as DataFrames; statistics,
searches, reports, price recommendations and the write jobs that place
orders, record returns and maintain the catalogue are DataFrame
transformations over whole tables.
"""

from shoplens.sources.tables import Shop, read_shop

__all__ = ["Shop", "read_shop"]
