"""Named jobs bound to their input tables.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds one ``<table>.parquet`` per input
table, and returns a DataFrame. Jobs that publish files also take an output folder; when it is
omitted they write under the session's checkpoint folder.
"""
