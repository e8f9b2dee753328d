"""Warehouse table names, grouped by medallion layer.

Bronze is a raw copy of the sources. Silver holds the cleaned models. Gold serves the
dashboards.
"""

from orderflow.sources.schemas import SOURCES

BRONZE = {name: f"bronze/{name}" for name in SOURCES}
QUARANTINE = "bronze/quarantine"
DELIVERED_FILES = "bronze/delivered_files"

ORDERS = "silver/stg_current_orders"
LINES = "silver/stg_order_items"
CATALOG = "silver/stg_products"

FACT = "gold/fct_order_revenue"
STORE_REVENUE = "gold/revenue_per_store"
TOP_CATEGORIES = "gold/top_category_per_store"

CATEGORY_SUGGESTIONS = "audit/category_suggestions"
SUSPECT_FIGURES = "audit/suspect_figures"

# Keys of the manifest notes that track progress: the orders high-water mark, the progress of the
# landing stream, the last bronze version applied to the models, and the layers that an
# interrupted build has yet to write.
ORDERS_WATERMARK = "orders_mark"
LANDING_STREAM = "landing_stream"
MODELLED_VERSION = "modelled_version"
UNFINISHED_BUILD = "unfinished_build"
