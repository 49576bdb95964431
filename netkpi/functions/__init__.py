"""Column expressions shared by the jobs (see ``expressions``).

Each function returns a ``Column`` built from ``pyspark.sql.functions`` only,
so it stays inside whole-stage code generation.
"""
