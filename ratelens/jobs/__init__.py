"""Runnable jobs: each takes ``(spark, tables_dir)``, loads the tables it needs and runs one analysis.

Jobs whose output is stored (token tables, quarantines, reports, enriched
tables) write it under a fresh folder of the session's checkpoint directory
(``spark.checkpoint.dir``) and return what they stored, read back.
"""
