"""Jobs over a data folder, each taking (spark, data_dir), and DuckDB statements restating their results."""
