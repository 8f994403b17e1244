"""Registry of streaming jobs and their input tables, with live and replay modes."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillwise.cleaning.shop import CleanedShop
from tillwise.inventory.demand import demand_stats, reorder_point
from tillwise.operators.arrival import split_by_id
from tillwise.operators.sizing import tasks_to_hold
from tillwise.sources.store import OutputFolder, write_table
from tillwise.streaming import conversion, products, sales
from tillwise.streaming.runtime import StreamJob, read_inbox


class StreamSpec(NamedTuple):
    """A job factory, the tables it streams from an inbox, and its inputs from stored tables.

    Stored tables may grow while the job runs, so they are either streamed or reloaded.
    """

    make_job: Callable[..., StreamJob]
    streamed: tuple[str, ...]
    stored: Callable[[CleanedShop], list] = lambda shop: []

    def attach(self, shop: CleanedShop, inbox: str, folder: str) -> StreamJob:
        """Build a job that reads files arriving in `inbox`, without starting it."""
        streams = [read_inbox(shop.spark, inbox, table) for table in self.streamed]
        return self.make_job(*streams, *self.stored(shop), folder)

    def replay(
        self, shop: CleanedShop, folder: str | None, num_batches: int = 3
    ) -> DataFrame:
        """Replay the shop's full history for backfill or validation and return the output table.

        Rows are written to `<folder>/inbox` in batches ordered by ID. The job stops after each
        batch and resumes from its checkpoint, as it does in scheduled runs.
        """
        output = OutputFolder(shop.spark, folder)
        tables = shop.tables(self.streamed)
        batches = {
            name: split_by_id(df, df.columns[0], num_batches)
            for name, df in tables.items()
        }
        job = None
        for batch_index in range(num_batches):
            for name in self.streamed:
                batch_path = f"inbox/{name}/delivery-{batch_index}"
                if not output.has(batch_path):
                    write_table(batches[name][batch_index], output.path(batch_path))
            job = job or self.attach(shop, output.path("inbox"), output.root)
            job.catch_up(state_partitions=max(map(tasks_to_hold, tables.values())))
        return job.read()


def _stream_source(table: str) -> Callable[[CleanedShop], list[DataFrame]]:
    return lambda shop: [shop.stream(table)]


def _reorder_points(shop: CleanedShop) -> list[Callable[[], DataFrame]]:
    def compute_reorder_points() -> DataFrame:
        refreshed_shop = shop.reopened()
        return reorder_point(
            demand_stats(refreshed_shop.sales, refreshed_shop.stocked_products)
        )

    return [compute_reorder_points]


STREAMS = {
    "clean_order_items": StreamSpec(sales.clean_lines_job, ("order_items",)),
    "daily_revenue": StreamSpec(
        sales.daily_revenue_job, ("order_items",), _stream_source("shop_orders")
    ),
    "weekly_active_customers": StreamSpec(sales.weekly_activity_job, ("shop_orders",)),
    "rfm_features": StreamSpec(
        sales.purchase_history_job, ("shop_orders",), _stream_source("order_items")
    ),
    "product_ratings": StreamSpec(products.product_ratings_job, ("reviews",)),
    "low_stock": StreamSpec(
        products.low_stock_job, ("catalog_drops",), _reorder_points
    ),
    "session_conversion": StreamSpec(
        conversion.session_conversion_job, ("web_sessions", "shop_orders")
    ),
}
