"""tidemill: event-stream and table processing on Spark DataFrames and Structured Streaming.

Jobs parse and tokenize received text, compute per-key running aggregates and event-time
tumbling windows with watermarks and late-data handling, consume partitioned message logs
from committed positions, and write restartable, exactly-once text file output.
"""

import sys

from pyspark import cloudpickle

# Functions that run inside Python workers (pandas batches, stateful streaming) are shipped
# by value, so executors need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
