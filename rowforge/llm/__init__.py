"""Operators that prepare web-scale text, pages and vectors for language-model
training: cleaning, deduplication, scoring, decontamination, mixing, search and
archives. Nothing else in the library imports this package."""
