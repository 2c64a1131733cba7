"""Reports on the star schema. Each takes a SparkSession and the warehouse directory.

Unless otherwise documented, a total ignores null sales and is null if all its sales are null.
"""
