"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- Null text is treated as an empty string. Text is never truncated.
- Every input row produces its own result, including duplicate rows and rows with a null or duplicate id.
- Other columns are ignored, regardless of name. Operators that filter or rewrite documents pass them through unchanged.
- An empty input produces an empty result with the usual schema.
"""

from callyield.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
