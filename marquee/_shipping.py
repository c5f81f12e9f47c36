"""Ship modules that hold Python worker code to the executors by value.

Python UDFs and ``mapInPandas`` functions are normally pickled by reference, which requires the
package to be installed on every executor. Modules registered here are pickled by value instead,
so the jobs run on a cluster where only PySpark, pandas and pyarrow are installed.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
