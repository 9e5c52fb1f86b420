"""stockroom: retail stock analytics on Spark.

From raw opening-stock, purchase and sales extracts the package cleans the data,
reconstructs the daily stock of every store and product, builds a star schema
(monthly turnover, products, SKUs, stores, vendors, lead times, ABC-XYZ grades)
and produces replenishment, overstock and data-quality reports.  Every step is
a function from DataFrames to a DataFrame, so Catalyst plans the whole chain.
"""

from stockroom.config import Settings

__all__ = ["Settings"]
