"""Text corpus preparation for language-model training: filtering, deduplication, scoring, mixing.

Nothing else in the library depends on this package.
"""
