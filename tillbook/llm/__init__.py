"""Text preprocessing for LLM training: cleaning, deduplication, formatting and sequence packing.

Each operator takes DataFrames and returns a DataFrame. Documents are rows with an integer
``doc_id`` and a ``text`` column. Unless an operator documents otherwise:

* null text is treated as an empty string, and text is never truncated;
* IDs may be null or duplicated, and the output has one row per input row, including duplicates;
* extra columns have no effect, whatever their names: reports drop them and filters preserve them;
* empty input produces an empty DataFrame with the usual schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that it need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
