"""Cleaned views of the shop's tables, used as input by most analyses."""

from functools import cached_property

from pyspark.sql import DataFrame

from tillwise.cleaning.catalog import enrich_with_catalog
from tillwise.cleaning.tables import transform_per_order
from tillwise.revenue.sales import order_sales, sales_lines
from tillwise.sources.shop import Shop


class CleanedShop(Shop):
    """Raw tables plus lazy cleaned views, for jobs that run outside the refresh pipeline."""

    @cached_property
    def lines(self) -> DataFrame:
        """Deduplicated order lines with a non-null order ID."""
        return transform_per_order(self.items, lambda lines: lines)

    @property
    def sales(self) -> DataFrame:
        return transform_per_order(
            self.items, lambda lines: sales_lines(lines, self.orders)
        )

    @property
    def order_sales(self) -> DataFrame:
        return transform_per_order(
            self.items, lambda lines: order_sales(lines, self.orders)
        )

    @property
    def stocked_products(self) -> DataFrame:
        """All products with the latest supplier catalog data, which is null if unmatched."""
        return enrich_with_catalog(self.products, self.catalog)
