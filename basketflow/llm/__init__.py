"""Operations for preparing language-model training data at scale.

Each module holds one operation on a DataFrame of documents, pages or vectors,
and the job that applies it to the tables of a data folder. Nothing outside
this subpackage depends on it.
"""
