"""Column expressions for parsing the free-text attributes of appraisals.

Every function takes and returns ``pyspark.sql.Column`` objects built from
built-in Spark functions, so they run inside whole-stage code generation and
never raise on bad input: anything that cannot be parsed becomes NULL.
"""
