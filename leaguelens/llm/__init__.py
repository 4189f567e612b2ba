"""Operators that prepare text corpora for language-model training.

Each module holds one operator: near-duplicate removal on embeddings and on
word shingles, token counting, benchmark decontamination, pseudonyms for
personal data, sampled subword segmentation, quality and toxicity scores, chat
formatting and a compressed token store.  ``queries`` applies them to whole
tables.
"""
