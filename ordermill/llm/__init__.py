"""Text corpus preparation for language-model training: filter, deduplicate, tokenize, pack, shard, search and audit.

Documents are rows with a long ``doc_id`` and a string ``text``. Operators that add columns overwrite existing columns
of the same name and preserve all others. The rest of the library doesn't depend on this package.
"""

from ordermill.session import pickle_module_by_value

pickle_module_by_value(__name__)
