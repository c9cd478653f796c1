"""Ready-to-run jobs over the working tables of `gleanery.sources.tables`.

Each job takes a SparkSession and the directory containing those tables, and returns a DataFrame.
Output tables and data quality reports are written under `out_dir`, which defaults to a new
directory under `workspace.output_root`. Jobs never modify their input.

A `<JOB>_SQL` constant holds the equivalent DuckDB query for that job with its default arguments.
"""
