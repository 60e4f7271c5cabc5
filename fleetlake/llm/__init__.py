"""Text corpus preparation for language model training: filtering, deduplication, mixing, packing and sharding.

Operators that add columns preserve all other input columns. An input column with the same name as an added column
is overwritten.
"""
