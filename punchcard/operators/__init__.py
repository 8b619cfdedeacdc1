"""DataFrame operators that Spark lacks, or whose naive implementation fails on skewed keys.

These operators are generic and contain no loyalty programme logic.
"""
