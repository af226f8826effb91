"""Trip pipelines composed from the operators: revenue reports, for-hire trip reports,
warehouse models, loads, lake layout, data tests, product pages and scoring.

Every public job takes ``(spark, data_dir)`` (the folder holding the lake tables)
plus keyword parameters, and returns a DataFrame.
"""
