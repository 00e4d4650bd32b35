"""Operators that turn crawled documents into training data for language models.

Nothing else in the library depends on this package.
"""

from cabcarbon.session import register_pickle_by_value

register_pickle_by_value(__name__)
