"""Operations for preparing text corpora: language, copies, overlaps, toxicity, secrets, tokens, shards.

Every operator takes a table of documents (an id column and a text column), treats
a NULL text as empty, ignores any further columns and works on an empty table.
"""
