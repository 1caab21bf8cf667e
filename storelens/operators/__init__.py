"""DataFrame -> DataFrame operators.

Operators never print, collect rows or change session settings; they only
build plans.  Column names and constants are keyword arguments.
"""
