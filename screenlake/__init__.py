"""screenlake: market-data cleaning, indicator and screening jobs on Spark.

The package turns raw vendor bars and broker trade exports into stored price,
indicator and trade tables, computes RSI and moving averages for every listing
with window functions, screens the results into buy, sell and trend signals and
composes a daily digest per watchlist.  Every operator is a DataFrame -> DataFrame
function; readers, writers and jobs are the only code that touches storage.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "schemas", "session"]
