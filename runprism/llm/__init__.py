"""Text corpus preprocessing for LLM training: extraction, filtering, deduplication, mixing and tokenization.

Operators take and return DataFrames. Those that add columns overwrite any input column with the same name
and preserve all other input columns. Nothing else in the library depends on this package.
"""

from runprism.workers import pickle_module_by_value

pickle_module_by_value(__name__)
