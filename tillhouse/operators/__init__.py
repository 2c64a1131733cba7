"""DataFrame transformations shared by the batch jobs, streams and reports.

All of them assume the data may be skewed, with a single key holding a large share of the rows.
"""
