"""Operations of a training-data pipeline over a corpus of documents.

Each module holds one operator: a function from DataFrames to DataFrames with
a general interface, and a thin report function of (spark, root) that applies
it to the landed tables.
"""
