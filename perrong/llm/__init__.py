"""Preparing text corpora for training language models.

Each module holds one operator: it takes and returns DataFrames and works on
whole texts of any size, with work and storage that grow with the input.
``perrong.llm.queries`` applies them to the tables of a data folder.

Shared conventions: a null text counts as empty unless an operator says
otherwise, columns an operator does not need are ignored or passed through,
and ``doc_id`` names a document (repeated rows of one id are one document).
"""
