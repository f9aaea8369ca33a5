"""Ship executor-side Python code with the task instead of importing it on workers.

Functions that run inside ``mapInPandas`` are pickled with the task.  Marking
their module for pickling by value lets executors run them without the
package being installed on every worker.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
