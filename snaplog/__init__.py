"""snaplog: turn repeated playlist snapshots into compact, queryable history on Spark.

The package is organised by role:

* ``functions``  -- column expressions (time parsing, text normalisation, patterns)
* ``sources``    -- readers and writers (parquet tables, JSON pages, CSV, JDBC)
* ``operators``  -- generic DataFrame operators (dense ids, change logs, checks, joins)
* ``plans``      -- the playlist model built from the operators, one function per job
* ``streaming``  -- Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
