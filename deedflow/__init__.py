"""Spark jobs that turn property-sale spreadsheets into clean, typed tables.

Subpackages: ``functions`` (column rules), ``operators`` (DataFrame steps and
reports), ``sources`` (tables, CSV, workbooks, HTML links, landing files),
``plans`` (the two cleaning presets and whole jobs) and ``streaming``
(incremental versions of the jobs). ``deedflow.entrypoints`` runs each job over a
folder of input tables.
"""

import sys

from pyspark import cloudpickle

# Spark pickles this package's functions with their code, so that executors run them
# without having the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
