"""Structured Streaming jobs. Each resumes from its checkpoint without losing or duplicating rows.

In API names, a *delivery* is a micro-batch: the rows that arrived since the previous trigger. Apart from the four
medallion stages, each job is an object whose ``start`` returns the running query and whose ``read`` returns its table.
"""
