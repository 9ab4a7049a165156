"""Text corpus preprocessing for language model training.

The rest of the library doesn't depend on this package. :mod:`planlens.llm.jobs` provides the entry
points that read from a data directory; the other modules provide DataFrame transformations.
"""
