"""Preparing text for language-model training, as Spark jobs.

packing            documents cut and packed into fixed token windows
secret_scan        credentials in text, by keyword, pattern and checksum
decontamination    benchmark passages inside documents, word changes allowed
near_duplicates    groups of near copies by weighted MinHash
token_count        tokens per document by byte-pair merging
toxicity           document and sentence toxicity learned from document labels
repeated_passages  long passages that repeat across documents
text_quality       quality scores from learned subword vectors
line_rules         line-by-line content labels and text statistics
repeated_lines     lines that many documents share
phrases            fixed phrases of two to four words
manifest           a tree of hashes that proves documents unchanged
web_archive        WARC archives of pages and their merged capture index
jobs               one function of (spark, data_dir) per job

Every operator takes a DataFrame with a key and a text column, ignores all
other columns, and reads a missing text as the empty text.
"""
