"""Spark-native bronze / silver / gold lakehouse jobs for a music-streaming star schema.

Sub-packages:

* ``sources``   - reading source tables, incremental extract with high-water marks,
                  bronze landing, schema evolution and rescue of landed runs.
* ``functions`` - column expressions used by the cleaning steps (duration band,
                  title cleaning, name upper-casing, e-mail check, ...).
* ``operators`` - reusable DataFrame operators: data-quality rules, type 1 / type 2
                  change capture, metadata-driven joined views, key-bucketed upserts.
* ``plans``     - the jobs themselves: silver and gold layers, reports, the hit-track
                  model, and the extract loop, each as ``(spark, folder) -> DataFrame``.
* ``streaming`` - run-once and continuous Structured Streaming flows that keep the
                  silver and gold tables current as new runs land.
"""

__all__ = ["session"]
