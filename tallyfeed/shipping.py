"""Sends the Python code that runs inside tasks along with the task.

Modules whose functions run in Python workers (pandas scans, the name
normaliser, the stateful stream step) register themselves here, so that
Spark pickles those functions by value. Executors then need only pandas and
pyarrow, not an installed copy of this package.
"""

from __future__ import annotations

import sys


def ship_with_tasks(module_name: str) -> None:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
