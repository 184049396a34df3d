"""regioncast: per-region demand series and forecasts from timestamped, geolocated trip records.

The library is a set of DataFrame -> DataFrame operators (``regioncast.operators``), table readers
and writers (``regioncast.sources``), column expressions (``regioncast.functions``), whole jobs
that compose them (``regioncast.plans``) and streaming variants (``regioncast.streaming``).

The grouped Pandas functions the operators hand to Spark are shipped to the Python workers by
value, so executors need no installed copy of the package.
"""

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

__version__ = "0.1.0"

_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
