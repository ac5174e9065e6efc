"""Preparing text corpora for language-model training.

Every operator is a function from DataFrames to a DataFrame: mixing sources,
scoring quality and toxicity, extracting page text, removing benchmark
passages and repeated passages, linking near-duplicates, packing chats and
writing token ids. Nothing else in the library imports this subpackage.
"""
