"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pathspan.plans.attribution import queries as attribution
from pathspan.plans.custody import queries as custody
from pathspan.plans.holds import queries as holds
from pathspan.plans.marketing import queries as marketing
from pathspan.plans.roster import queries as roster

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (attribution, marketing, holds, custody, roster)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and inspect.getmodule(function) is module
    and name[0] != "_"
}
