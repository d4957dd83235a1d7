"""Operators that prepare text collections for training language models.

They read a table of documents (doc_id, text, lang, source, ...) or of vectors
(vec_id, embedding). `linkrank.llm.queries` applies each one, with its default
parameters, to the tables of a data folder.
"""
