"""legworks: daily flight-delay landings turned into clean, partitioned Parquet with Spark.

Subpackages: ``functions`` (column expressions), ``operators`` (DataFrame
transforms, rules and reports), ``sources`` (landing area, processed zone,
landing tables), ``plans`` (loads) and ``streaming`` (restartable streams);
``jobs`` wires them into one function per report or load.
"""

__version__ = "0.1.0"
