"""rowforge: turn raw catalogue dumps, delimited files and fetched web pages into
clean, typed, relational tables with Spark DataFrames.

Sub-packages:

* ``sources``   - readers of the raw inputs and the staging (validation) step.
* ``functions`` - Column expressions (id parsing, sentinel handling, cell typing).
* ``operators`` - reusable table operators: dimensions, gap-free ids, reshaping,
  key checks, graph closures, approximate statistics.
* ``plans``     - the jobs composed from them: the normalized movie model, its
  analytics, the delimited-file loader and the book catalogue extraction.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__all__ = ["session"]
