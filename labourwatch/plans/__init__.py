"""End-to-end jobs. Each public function takes (spark, data_dir, **parameters)
where data_dir is a folder holding the stored tables as <name>.parquet, and
returns a DataFrame. Jobs with side effects write into a fresh folder under the
shared root (``spark.checkpoint.dir``) and return what they wrote."""
