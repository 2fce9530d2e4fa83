"""Preprocess web pages and documents for language model training.

Operators take DataFrames with the schemas in :mod:`tallyhouse.llm.inputs`. Throughout the package,
words are delimited by ASCII whitespace and null text is treated as an empty string.
Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
