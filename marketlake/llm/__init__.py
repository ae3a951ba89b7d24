"""Operators for preparing training text: cleaning, de-duplication, mixing,
tokenising and formatting. Nothing else in the library depends on them.
"""
