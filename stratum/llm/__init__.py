"""Training-corpus operators: search, scoring, filtering, deduplication, mixing, packing and archives.

Functions that run inside tasks travel with them, so executors need numpy,
pyarrow and the operator's own third-party packages, but no copy of this one.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
