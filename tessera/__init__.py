"""tessera: Spark-native analytics over landed text, relational tables, versioned
cell stores, trade series, sensor streams, route graphs and rating models.

Every job is a DataFrame-in, DataFrame-out plan that Catalyst optimises; the
modules are grouped as

* ``tessera.sources``   readers for landed text files and project tables, and sinks
* ``tessera.functions`` reusable Column expressions (parsing, keys, rounding)
* ``tessera.operators`` table operators (relational, statistics, cells, trades,
                        graphs, machine learning)
* ``tessera.plans``     the named jobs, one module per data domain
* ``tessera.streaming`` Structured Streaming jobs over sensor readings
"""

__version__ = "0.1.0"
