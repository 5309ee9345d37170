"""End-to-end jobs and reports over the intake tables.

Every public query function takes ``(spark, tables_dir)``: the folder holding
the Parquet tables (``person_lines``, ``landing_files``, ``run_log``,
``person_directory``, ``review_labels``, ``dataflow_specs``) and returns a
DataFrame.  Jobs that write files put them under a fresh run folder inside the
cluster's shared checkpoint folder.
"""
