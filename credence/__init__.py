"""credence: point-in-time customer features, model training and exploratory
statistics for retail-credit analytics, written as Spark DataFrame jobs.

Subpackages
-----------
sources    declared table schemas, readers, curated ingest and staging sinks
functions  small column-expression helpers shared by the operators
operators  reusable DataFrame -> DataFrame building blocks (features, splits,
           metrics, distributions, neighbours, boosted trees, search)
plans      the named jobs: each reads the raw tables from a folder and returns
           a DataFrame, with reference SQL beside it where one can be stated
streaming  Structured Streaming versions of the ingest jobs
"""

import sys

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Pickle this package's functions by value inside Spark tasks.

    Per-partition NumPy steps call helpers defined in this package; pickled
    by value, they run in Python workers that cannot import the package
    (for example when it is not installed on the executors).
    """
    try:
        from pyspark import cloudpickle
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
    except (ImportError, AttributeError, ValueError):
        pass


_ship_code_with_tasks()
