"""cormorant: Spark-native analytics jobs over text, sentence, vector, image and point tables.

Every public function takes and returns Spark DataFrames (or Columns) and leaves the
physical plan to Catalyst; Python runs inside tasks only where a batch of rows is
handed to NumPy through Arrow (neural-network scoring, pixel decoding, PNG packing,
frequent-item summaries).

Sub-packages:
    sources    table readers with declared schemas, file sources and sinks
    functions  Column-level expressions (tokenizers, vector maths, parsing)
    operators  DataFrame-level building blocks (dedup, ranking, pair joins, grid joins,
               k-means rounds, least squares, network scoring, image decoding)
    plans      end-to-end jobs that read the tables and compose operators
    streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside tasks (pandas UDFs, mapInPandas and
# applyInPandas bodies) are shipped by value, so executors need only PySpark, NumPy
# and pandas, not an installed copy of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
