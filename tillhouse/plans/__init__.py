"""Batch jobs for importing, enriching, loading, validating and maintaining warehouse data.

Each job takes a SparkSession and an input directory, and returns a DataFrame. Jobs that write also
take ``output_dir``. If it is omitted, the job does a dry run that writes to scratch space.
"""
