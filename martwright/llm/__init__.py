"""Text corpus preparation for language model training: scoring, filtering and packing.

Embedding operators are documented in ``vectors``. All other operators take documents with an
integer ``doc_id`` and a ``text`` column, and handle edge cases consistently:

* Extra columns are ignored, whatever their names. Join the result on ``doc_id`` to recover them.
* Null text is treated as empty. Rows with a null id cannot be referenced and are dropped.
* Invalid UTF-8 bytes are decoded as the replacement character.
* Rows with the same id are treated as duplicates.
* Texts are never truncated. Task memory grows only with the length of the longest text.
* Empty input produces an empty result with the usual schema.
"""
