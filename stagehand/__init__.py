"""stagehand: batch warehouse loading and SQL jobs on Spark.

Read files and catalog tables under explicit schemas, run ordered SQL and
Python steps, stage dated file drops from a manifest, keep the latest row per
key, number rows gap-free at scale, and append, overwrite, upsert or delete
into tables with a run id for auditing.
"""

__version__ = "0.1.0"
