"""Refresh pipeline stages (sets of tables saved together) and their shared run context."""

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame

from tillwise.functions.money import is_sale
from tillwise.inventory.demand import demand_moments
from tillwise.operators.sizing import is_broadcastable, small_tasks
from tillwise.plans.sums import (
    DEMAND_AGGREGATE,
    LINE_AGGREGATES,
    COUNT_AGGREGATES,
    with_is_new_flag,
    enrich_order_lines,
    aggregate_by_buyer,
    aggregate_by_product,
    tally,
    with_new_order_flags,
)
from tillwise.revenue.sales import can_cluster_by_order
from tillwise.sources.scratch import materialize
from tillwise.sources.shop import Shop
from tillwise.sources.store import OutputFolder, SplitOutput

# Tables under this prefix are internal state for incremental updates, not outputs. They contain
# no names, addresses or free text.
STATE_PREFIX = "state/"
DUPLICATE_LINES_TABLE = f"{STATE_PREFIX}repeated_lines"
# Pending markers are stored inside a table's folder so that a full run clears them on overwrite.
PENDING_UPDATE_MARKER = f"{DUPLICATE_LINES_TABLE}/_notes/update"
PENDING_ERASURE_MARKER = f"{DUPLICATE_LINES_TABLE}/_notes/erasure"


def sums_table(name: str) -> str:
    return f"{STATE_PREFIX}sums_{name}"


class RunContext:
    """Inputs and outputs shared by all stages. Only the cleaning stage needs the `raw` tables.

    Most tables derive from the `LINE_AGGREGATES`, which the cleaning stage saves. A downstream
    stage run on its own recomputes them from the cleaned tables, so it depends only on those.
    """

    def __init__(
        self, out: OutputFolder, raw: Shop | None = None, rescue_dates: bool = False
    ):
        self.out = out
        self.raw = raw
        self.rescue_dates = rescue_dates
        # Tables that this run writes, updates or reuses from a completed stage.
        self.fresh: set[str] = set()
        self._shared: dict[str, DataFrame] = {}
        self._locks = {name: Lock() for name in ("lines", *LINE_AGGREGATES)}

    def saved(self, name: str) -> DataFrame:
        return self.out.read(name)

    def lines(self, with_repeats: bool = False) -> DataFrame:
        """Return the enriched saved order lines. All callers share the first call's result."""

        def build_enriched_lines() -> DataFrame:
            items, orders = (
                with_is_new_flag(self.saved(n))
                for n in ("clean_order_items", "clean_orders")
            )
            duplicates = (
                with_is_new_flag(self.saved(DUPLICATE_LINES_TABLE))
                if with_repeats
                else None
            )
            products = (
                self.raw.products if with_repeats else self.saved("clean_products")
            )
            source_items = self.raw.items if with_repeats else items
            if is_broadcastable(orders) or not can_cluster_by_order(source_items):
                return enrich_order_lines(items, duplicates, orders, products)
            return with_new_order_flags(
                enrich_order_lines(items, duplicates, orders.hint("merge"), products)
            )

        return self._once("lines", build_enriched_lines)

    def sums(self, name: str) -> DataFrame:
        if sums_table(name) in self.fresh:
            return self.saved(sums_table(name))
        if name in COUNT_AGGREGATES:
            return tally(name, self.saved)
        return self._once(name, lambda: LINE_AGGREGATES[name](self.lines()))

    @property
    def daily_amounts(self) -> DataFrame:
        """Amounts by day and category, small enough to coalesce and so avoid later shuffles."""
        return self.sums("by_day").coalesce(1)

    @property
    def daily_sales(self) -> DataFrame:
        return self.daily_amounts.filter(is_sale())

    @property
    def demand(self) -> DataFrame:
        if sums_table(DEMAND_AGGREGATE) in self.fresh:
            return aggregate_by_product(self.saved(sums_table(DEMAND_AGGREGATE)))
        return demand_moments(self.sums("by_product_and_day"))

    @property
    def buyers(self) -> DataFrame:
        return aggregate_by_buyer(self.sums("by_customer"))

    def _once(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        with self._locks[name]:
            if name not in self._shared:
                self._shared[name] = materialize(build(), name, bulky=True)
        return self._shared[name]


TableBuilders = Mapping[str, Callable[[RunContext], DataFrame | SplitOutput]]


@dataclass(frozen=True)
class Stage:
    """A set of tables built concurrently. Each may depend on tables listed before it."""

    name: str
    recipes: TableBuilders
    raw_inputs: Sequence[str] = ()
    saved_inputs: Sequence[str] = ()
    write_text: Callable[[OutputFolder], None] | None = None

    @property
    def outputs(self) -> list[str]:
        return [name for name in self.recipes if not name.startswith(STATE_PREFIX)]

    def check_inputs(self, ctx: RunContext) -> None:
        """Raise an error naming any input table that is missing or lacks a required column."""
        if self.raw_inputs:
            if ctx.raw is None:
                raise ValueError(
                    f"The {self.name} stage needs the location of the raw tables"
                )
            ctx.raw.tables(self.raw_inputs)
        for name in self.saved_inputs:
            ctx.saved(name)

    def save(self, ctx: RunContext, only: Collection[str] | None = None) -> None:
        """Overwrite all of the stage's tables and its text output, or just the tables in `only`."""
        table_names = [name for name in self.recipes if only is None or name in only]
        ctx.fresh.update(table_names)
        lines = ctx.raw.items if self.raw_inputs else ctx.saved("clean_order_items")
        with small_tasks(lines):
            ctx.out.save_all(
                {name: partial(self.recipes[name], ctx) for name in table_names}
            )
        if only is None and self.write_text:
            self.write_text(ctx.out)
