"""Operators that turn loaded documents into training data for language models.

They cover filtering (`url_filter`, `quality_rules`, `toxicity`), scoring (`language_model`), similarity search
(`jaccard_join`, `pivot_search`), source mixing (`mixing`) and tokenization (`token_counts`, `sentence_pieces`,
`token_store`). Documents are DataFrames with `doc_id` and `text` columns. Operators that add columns overwrite input
columns of the same name and preserve the rest. Nothing else in the library depends on this package.
"""
