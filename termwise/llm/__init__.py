"""Text corpus preprocessing for language-model training.

The operators are stateless DataFrame transformations; `queries` applies each one to its input table
with the production parameters. Nothing else in the library depends on this package.
"""
