"""Operators that turn raw text into training data for language models.

All operators handle edge cases as follows; their docstrings cover any additional rules:

- Null text is treated as empty, and empty input produces an empty result with the usual schema.
- Texts are never truncated. A task's memory usage grows only with its longest text.
- A document is identified by its ``doc_id`` and text together, so a null or duplicate id does not
  affect other rows.
- Extra input columns are never used in computations. Where an operator passes them through, an
  output column overwrites any input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
