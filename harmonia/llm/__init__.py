"""Operators that prepare text for training language models, each a DataFrame-in,
DataFrame-out function over documents: secrets, toxicity, licences, near duplicates,
repeated bytes and phrases, source mixing, token counts, vector search, decontamination.

``jobs`` holds the named jobs over a folder of tables; the rest of the library does not
import this package.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to executors by value, so these need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
