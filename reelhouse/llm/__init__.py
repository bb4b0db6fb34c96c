"""Text corpus preparation for language model training: cleaning, scoring, mixing and sharding.

Operators take a DataFrame of documents with an integer `doc_id` and a `text` column. Unless documented otherwise:

- null text is treated as an empty string, and text is processed without truncation;
- empty input produces an empty result with the usual schema;
- other columns are passed through, and are overwritten if they share a name with an output column.

Intermediate tables are written to the shared `spark.checkpoint.dir` directory, so they survive executor loss. To clean
them up afterwards, run the operator and write its result inside `reelhouse.scratch.scratch_scope`.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, pandas and PyArrow installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
