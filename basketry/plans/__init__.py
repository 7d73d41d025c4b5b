"""Jobs over a folder of tables.

A job reads named tables, runs operators and returns a DataFrame; the build
jobs also write their tables.  Every function here takes the Spark session
and the folder holding the input tables.
"""
