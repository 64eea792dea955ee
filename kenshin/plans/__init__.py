"""The jobs.  Each public function takes ``(spark, data_dir, **params)`` and
returns a DataFrame; jobs that write files take an ``out_root`` too."""
