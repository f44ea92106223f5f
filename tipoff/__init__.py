"""tipoff: league analytics for two-sided contests on Spark.

Game logs from many basketball leagues become cleaned game pairs, rolling and
exponentially weighted form, Elo ratings, head-to-head and schedule features,
standings and roster reports, a win-probability model and batch forecasts.
Every operator is a function from DataFrames to DataFrames; the `plans`
package wires them to the table store.
"""

__version__ = "0.1.0"
