"""Named jobs: each reads a folder of landed tables and returns its result.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the
documented defaults, and builds one lazy plan; nothing is collected on the
driver.
"""
