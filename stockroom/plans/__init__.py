"""Jobs and reports. Each module holds DataFrame-level functions and
``*_job(spark, source_dir)`` entry points that read a folder of raw tables."""
