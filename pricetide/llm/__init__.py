"""Text corpus preprocessing for language model training.

Operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. They select only the
columns they need, so extra input columns never collide with their internal ones.
"""

from pricetide.session import pickle_module_by_value

pickle_module_by_value(__name__)
