"""Operators: DataFrame to DataFrame steps of the warehouse model."""
