"""Text corpus preprocessing for language model training.

The rest of the library does not depend on this package. Its operators take DataFrames, and
`queries` applies each of them to a directory of tables.
"""
