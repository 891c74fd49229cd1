"""formcast: competition-results analytics on Spark.

Loads landed race-result feeds into validated history tables, builds rolling
form features, trains and scores a points model, and runs reproducible
what-if simulations of a championship, all as DataFrame -> DataFrame steps.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "ml"]
