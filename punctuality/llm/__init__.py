"""Operators for preparing language-model training text, one module each.

Every operator takes and returns DataFrames, reads whole texts and keeps
working when an input grows: no step collects documents, groups of copies or
candidate pairs to the driver or into one task.
"""
