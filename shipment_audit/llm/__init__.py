"""Corpus preparation for language-model training, on Spark tables of texts.

Each module holds one operator: near-duplicate grouping, main-text extraction
from web pages, subword encoding, toxicity scoring, host quality rules, exact
vector search, language-model scoring, licence scanning, source mixing, removal
of repeated passages, token counting, an audit of filters and ranked search by
words.  `queries` applies each to a folder of tables.
Operators read only the columns they name and return new tables, so extra
columns of the input never clash with theirs.
"""
