"""Load, validate, stage and analyse hourly foot-traffic counts with Apache Spark.

``functions`` provides column expressions, ``operators`` provides DataFrame transformations, ``sources`` reads and
writes tables, and ``plans`` and ``streaming`` compose them into batch and streaming jobs.
"""
