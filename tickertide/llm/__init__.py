"""Text corpus preprocessing for language model training.

One module per operator, each a function from DataFrames to a DataFrame. ``queries`` binds them
to the input tables. Nothing else in the library depends on this package.
"""
