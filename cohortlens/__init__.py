"""Measure how representative a student cohort is of the population, using Spark.

``jobs`` contains the entry points. Jobs read data through ``sources`` and apply the
DataFrame transformations in ``plans`` and ``streaming``, which are composed from the
general-purpose ``operators`` and column ``functions``.
"""

__version__ = "0.1.0"
