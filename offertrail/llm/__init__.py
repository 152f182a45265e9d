"""Text corpus preprocessing for language model training.

The operators take documents with an integer ``doc_id`` and a ``text`` column. Each documents how it
handles nulls, empty texts and duplicate rows. All of them guarantee that extra columns never affect
processing, whatever their names, and that empty input produces an empty result. Texts are never
truncated.

Words, n-grams and shingles are compared by hash. No other part of the project imports this package.
"""
