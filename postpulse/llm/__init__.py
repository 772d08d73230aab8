"""Preparation of text corpora for training language models.

Each module holds one operation on a DataFrame of documents (or pages, or
conversations): duplicate removal, quality and URL filtering, language-model
scores, packing, sharding and encoding.
"""
