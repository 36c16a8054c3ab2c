"""Domain-agnostic DataFrame operators, parameterized by column names and thresholds.

Parameters learned from data (cut points, outlier bounds, scales, category levels) are fitted once
and stored in a small object, which can then be applied to any number of DataFrames.
"""
