"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Unless documented otherwise, all operators handle edge cases the same way:

- each input row produces one output row, so duplicates are preserved and empty input gives empty output;
- null text is treated as an empty string, and null ids are passed through;
- texts are never truncated;
- only the documented columns are read, so other columns may have any name.
"""

from tickerlake.session import register_pickle_by_value

register_pickle_by_value(__name__)
