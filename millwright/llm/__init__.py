"""Text corpus preparation for language-model training: filtering, deduplication, decontamination and tokenization.

Operators that add columns overwrite any input column of the same name and pass all other columns through. An empty
input produces an empty result with the same schema.
"""
