"""Text preprocessing for language model training: filtering, deduplication, mixing, tokenization and packing.

Operators take a documents DataFrame with ``doc_id``, ``text`` and, where required, ``source``. They read only those
columns, so additional columns may have any name. Unless documented otherwise, null text is treated as empty,
duplicate rows are counted separately, and empty input produces empty output.

Nothing else in the library depends on this package.
"""
