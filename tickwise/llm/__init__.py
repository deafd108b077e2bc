"""Preparing large text and embedding corpora for language-model training.

Each module holds one operator. An operator takes a DataFrame and returns
one, names its columns by argument, and covers every row and every whole
text. ``queries`` applies the operators to the tables of a folder.
"""
