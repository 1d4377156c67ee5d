"""Named jobs over a data folder: each takes (spark, data_dir) and returns a DataFrame.

`data_dir` holds one Parquet folder per table (`claim_certifications.parquet`,
`wage_records.parquet`, ...).  Jobs that write use the session's shared
checkpoint folder.
"""
