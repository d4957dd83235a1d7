"""linkrank: link extraction and random-surfer ranking of wiki dumps on Spark.

Modules:
  functions  column expressions (dump patterns, trimming, rank arithmetic)
  sources    dump, edit feed and state readers; text and Parquet sinks
  operators  table-level steps: extraction, edges, graph views, rounds, order
  plans      the iterative ranking engine and whole jobs
  streaming  streaming ingest into upsert tables
  catalog    ready-made jobs of (spark, data_dir) over a folder of tables
"""

__version__ = "0.1.0"
