"""stridelake: a Spark-native analytics engine for ultra-race results.

Landed result CSV files flow through a bronze (raw), silver (clean) and gold
(star schema and marts) layout.  Every step is a plain DataFrame function built
from Spark's built-in expressions, so the same code runs in batch, in
Structured Streaming micro-batches and on a large cluster.

Sub-packages:

* ``functions`` -- column expressions (name and unit parsing, keys, casts).
* ``operators`` -- DataFrame-to-DataFrame steps: cleaning, the star schema,
  marts, profiling, quality checks and analytics.
* ``sources``   -- readers and writers: landed tables, landing-folder CSV,
  the country lookup and table sinks.
* ``streaming`` -- the incremental bronze, silver and running-count streams.
* ``plans``     -- the jobs a user runs: one function per report, taking a
  session and a folder of tables, and the medallion refresh.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Functions of this package that run inside Python workers (the vectorised
# UDFs and the stateful deduplication) are shipped by value, so executors do
# not need the package on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
