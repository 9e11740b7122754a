"""Jobs bound to a folder of input tables: one function per report, each
taking ``(spark, data_dir)`` and returning a DataFrame."""
