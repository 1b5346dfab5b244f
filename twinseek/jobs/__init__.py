"""Ready-to-run jobs. Each takes a SparkSession and the folder holding the
input tables (``<name>.parquet``) and returns the result DataFrame; jobs that
store tables write under a fresh folder in the shared checkpoint space
unless an output path is given."""
