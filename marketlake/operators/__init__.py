"""Operators: DataFrame -> DataFrame building blocks of the marts and loads."""
