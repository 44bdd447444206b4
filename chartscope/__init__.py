"""chartscope: a PySpark library for studying daily, per-market music charts.

Subpackages: ``functions`` (column expressions), ``sources`` (schemas, readers, sinks,
month dataset, catalog), ``operators`` (preparation, cohort, measures, clustering,
reports), ``plans`` (named jobs and the multi-step study), ``streaming`` (jobs over
arriving chart files).
"""
