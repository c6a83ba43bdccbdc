"""salesops: sales-operations analytics on Spark DataFrames.

Customer-record cleaning, web funnel analysis, monthly sales performance and
revenue-upside scoring of hotel prospects, each written as composable
DataFrame transformations of built-in Spark expressions.
"""

__version__ = "0.1.0"
