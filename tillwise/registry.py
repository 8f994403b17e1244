"""Registry of built-in queries, keyed by name. Each query is a function of `(spark, data_dir)`."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillwise.cleaning import queries as cleaning
from tillwise.cleaning import steps
from tillwise.customers import queries as customers
from tillwise.inventory import queries as inventory
from tillwise.plans import queries as plans
from tillwise.recommend import queries as recommend
from tillwise.reports import queries as reports
from tillwise.revenue import queries as revenue
from tillwise.reviews import queries as reviews
from tillwise.streaming import queries as streaming

_ANALYSIS_MODULES = (revenue, customers, reviews, recommend, inventory)
_MODULES = (reports, cleaning, steps, *_ANALYSIS_MODULES, plans, streaming)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}


def get_query_summary(name: str) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(QUERIES[name]).partition("\n")[0]
