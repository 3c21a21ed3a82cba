"""Predefined queries over one folder of input tables.

Every query takes ``(spark, folder)``, plus a period if it reads calls, and returns a DataFrame. Queries that write
output use a new folder under ``spark.checkpoint.dir``; the jobs in ``zonesense.plans`` and ``zonesense.streaming``
take explicit paths instead. Where a result can be expressed in SQL, ``sql/<query>.sql`` provides an independent
reference implementation for the default period, and the tests compare the two.
"""
