"""Reusable DataFrame transformations for queries and jobs.

Tables may be heavily skewed toward a single student, code or duplicate row. Operators therefore
aggregate before shuffling, and use windows and arrays only over values that do not grow with the
number of students: a student's terms, code combinations or courses.
"""
