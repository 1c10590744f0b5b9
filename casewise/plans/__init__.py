"""End-to-end jobs.  Each public job takes ``(spark, tables_dir)``, reads the source tables
under ``tables_dir`` and returns its answer as a DataFrame; jobs that publish layers write them
below the session's shared checkpoint folder and return what they wrote, read back."""
