"""shelfsort: Spark operators for profiling, featurizing, classifying, evaluating and
explaining semi-structured product records.

Every operator takes and returns DataFrames; fitted steps keep only data sized by
features, classes or trees on the driver. See README.md for the module map.
"""

__version__ = "0.1.0"
