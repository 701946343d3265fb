"""The jobs: each public function of ``(spark, tables_dir, ...)`` reads the input tables and returns a DataFrame."""
