"""Reports and document builders, each a lazy function of DataFrames.

Every module also has ``run_*`` jobs taking ``(spark, root)``: they read the stored tables under
``root`` and run the report with its standard parameters.
"""
