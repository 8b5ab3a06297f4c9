"""marketlens: market-data analytics on Spark.

Turns raw quote exports, quarterly statement payloads, volatility index history
and forum comments into clean tables; computes USD prices, daily moves,
financial ratios and daily sentiment; lines the series up by exact or nearest
date; and measures how they relate with correlation and least squares.

Every operator is a function from DataFrames to a DataFrame, so the same code
serves a handful of symbols or a whole market on a cluster.
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Pickle this package's functions by value, so Python tasks (pandas UDFs,
    mapInPandas) run on executors that do not have the package installed."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
