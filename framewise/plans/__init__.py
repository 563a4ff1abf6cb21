"""Jobs bound to concrete exports: each takes (spark, data_dir) and returns a DataFrame.

``data_dir`` holds one Parquet file per table (rides, readings, responses,
upload_files, upload_lines).  Jobs that write files take an optional output
folder and otherwise use a fresh folder under ``spark.checkpoint.dir``.
"""
