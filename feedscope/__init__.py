"""Spark analytics for captured social-post feeds and account snapshots.

The package is organised the way a Spark job is:

* ``sources``   -- declared schemas, table readers and the landing jobs that turn raw
                   feed lines and follower-lookup files into typed tables;
* ``functions`` -- column expressions (tokenizers, hashtag and mention rules, place and
                   time helpers) that stay inside Spark's code generation;
* ``operators`` -- DataFrame-to-DataFrame transforms built from those expressions; they
                   work on batch and streaming DataFrames alike;
* ``plans``     -- jobs of ``(spark, table_dir, **params)`` that read the tables, run the
                   transforms, write what the job must persist and return a DataFrame;
* ``streaming`` -- Structured Streaming versions of the live queries, with durable
                   checkpoints and exactly-once sinks.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
