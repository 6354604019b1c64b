"""Spark jobs for daily catalog snapshots, market ticks and option chains.

Package layers, from lowest to highest:

- ``functions``: column expressions.
- ``sources`` and ``sinks``: landing file readers and table writers.
- ``operators``: DataFrame transformations.
- ``plans`` and ``streaming``: restartable jobs that maintain persisted tables.
- ``queries``: predefined queries that run these layers over a directory of Parquet datasets.
"""

__version__ = "0.1.0"
