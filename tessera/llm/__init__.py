"""Preparation of text corpora for language-model training.

Each module holds one operation over a table of documents, vectors or chat
events, its general interface first and the jobs over stored tables last.
"""
