"""Operators that prepare a text corpus for training a language model.

Each module implements one operator that takes and returns DataFrames; :mod:`civitide.llm.jobs`
applies them to the tables in a corpus directory. Nothing else in the library depends on this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need the third-party libraries installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
