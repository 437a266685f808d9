"""reelwise: movie-recommender analytics, batch jobs and faceted reports on Spark DataFrames.

Every public function takes and returns DataFrames (or writes them); the plan-level jobs in
``reelwise.plans`` read named Parquet tables from a base folder and wire the operators together.
"""

__all__ = ["session", "functions", "sources", "operators", "plans", "streaming"]

import sys as _sys

try:
    # Ship the package's functions to Python workers by value, so tasks run even where the
    # package is not installed on the executors (for example local sessions started elsewhere).
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
