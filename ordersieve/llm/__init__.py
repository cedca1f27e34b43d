"""Operators that turn a text corpus into training data for language models.

Clean it with ``language_id``, ``url_filter``, ``near_duplicates``, ``decontamination`` and ``suffix_tree``; search it
with ``top_k``; format it with ``transcripts``, ``bpe``, ``token_counts`` and ``token_files``. ``queries`` applies each
operator to a directory of tables. The rest of the library doesn't depend on this package.
"""
