"""Batch jobs that read a ledger, transform it and publish the result.

Every job takes an `output_dir` and returns a report on what it published there. Passing the
ledger's own directory updates it in place. Omitting it performs a dry run that writes to a new
directory under `spark.checkpoint.dir`.
"""
