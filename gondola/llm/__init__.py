"""Operators that prepare text corpora for model training.

Tokenising and packing, duplicate detection on texts and vectors, language
identification, personal data, main text of web pages, URL rules and
sharding. :mod:`gondola.llm.jobs` applies each of them to a lake folder.
"""

import sys

from pyspark import cloudpickle

# Functions of this package run inside Python workers; pickle them by value
# so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
