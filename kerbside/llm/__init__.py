"""Text preprocessing for language model training: filtering, deduplication, mixing, formatting and packing.

Operators take a DataFrame of documents with a ``text`` column and, if the output references documents, an integer
``doc_id``. Output columns overwrite input columns of the same name. Nothing else in the library depends
on this package.
"""
