"""Jobs: each public function takes ``(spark, tables_dir, **parameters)`` and returns a
lazy DataFrame (jobs that write also perform their writes)."""
