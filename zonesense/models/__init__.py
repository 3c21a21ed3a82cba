"""Indices, predictor preparation and spatial regression models.

Data that scales with the number of zones stays in Spark. Fitting collects only summaries whose size depends on the
number of columns.
"""
