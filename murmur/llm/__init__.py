"""Operations on text corpora that prepare training data for language models.

Nothing else in the library imports this package. Each module holds one
operation; ``queries`` runs each of them over a folder of the standard tables.
"""
