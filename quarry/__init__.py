"""quarry: DataFrame operators and jobs for text, movie-credit, tweet-stream,
link-graph, search and accident data, built on Spark's own expressions.

Modules:

* ``quarry.functions`` - column expressions (tokenizers, title grammar, dates).
* ``quarry.sources`` - readers and writers for line files, TSV and tables.
* ``quarry.operators`` - DataFrame -> DataFrame operators, composable with
  ``df.transform``.
* ``quarry.streaming`` - Structured Streaming jobs over keyed record logs.
* ``quarry.plans`` - end-to-end jobs that read a folder of tables and return
  the result DataFrame.
"""

__all__ = ["functions", "sources", "operators", "streaming", "plans", "session"]
