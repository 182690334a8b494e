"""Make worker-side helper modules travel with the task.

Python functions that run on executors (a pandas UDF, a ``mapInPandas``
body) are normally pickled by reference, which requires the package to be
installed on every executor.  Modules registered here are pickled by value
instead, so the few small helpers that run on executors work whether or not
the package was shipped with ``--py-files``.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions of ``module_name`` by value from now on."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
