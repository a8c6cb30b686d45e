"""Operators that turn crawled pages, documents and conversations into training data for language models.

Nothing else in the library imports this package. All operators follow these conventions:

- They read only the columns listed in their docstring. Output columns overwrite existing columns of the same name.
- Null text is treated as an empty string, and input text is never truncated.
- Empty input produces an empty result with the usual output schema.
"""
