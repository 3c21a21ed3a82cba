"""DataFrame transformations from call records to zone features, and data quality checks on their inputs.

Functions with a ``by`` argument use those columns as extra grouping keys, so several periods can be processed in one
pass.
"""
