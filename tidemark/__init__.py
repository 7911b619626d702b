"""tidemark: load delimited data feeds into lake tables and keep their history.

The library is a set of DataFrame-to-DataFrame functions plus thin jobs on top:

* ``tidemark.sources``   reading landed delimited files, Avro-typed feeds and catalog tables
* ``tidemark.functions`` column expressions shared by the jobs (null-safe comparison,
  run-date stamps, delimited text rendering)
* ``tidemark.operators`` the Type 2 slowly changing dimension merge, its audit views,
  history checks and count reports
* ``tidemark.sinks``     history tables, staging, report tables and text exports
* ``tidemark.plans``     daily load jobs (full refresh, dated append, SCD2) and the
  named queries over a folder of feed tables
* ``tidemark.streaming`` the same loads driven by a file stream that takes each file once
"""

__version__ = "0.1.0"
