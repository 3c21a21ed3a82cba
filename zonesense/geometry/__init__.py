"""Geospatial processing: zone metrics, tower service areas, their overlay, and boundary validation and repair.

A zone layer has one row per zone, ``(code_7, geometry)``, in planar metres.
"""
