"""Operators that prepare a text corpus for training language models.

They accept any DataFrame with the configured input columns and share these conventions:

- Other columns pass through. An output column replaces an input column of the same name.
- Empty input yields an empty result with the usual schema.
- Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only requires
  rerunning its tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
