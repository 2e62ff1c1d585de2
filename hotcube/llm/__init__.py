"""Operations on text corpora for training language models.

Each module holds one operation as column expressions or DataFrame functions.  Nothing
else in the library depends on this subpackage.
"""
