"""strata: topic modelling, record search and table changes as Spark jobs.

The package is organised by what the code is:

* ``functions`` - Column expressions (tokenisers, array extremes, JSON).
* ``operators`` - DataFrame -> DataFrame building blocks (vocabulary, vectors,
  record filters and facets, table changes, dense ranking).
* ``sources`` - readers for tables, text-file folders and JDBC.
* ``plans`` - end-to-end jobs that read named tables from a folder and return
  the DataFrame a user asks for.
* ``streaming`` - Structured Streaming versions of the ingest and change jobs.
"""

__version__ = "0.1.0"
