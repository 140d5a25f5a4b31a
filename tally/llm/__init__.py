"""Operators that prepare text corpora for training language models.

    toxicity          convolutional text classifier with thresholds per language
    secret_scan       credentials and other high-entropy strings in texts
    chat_format       conversations as marked-up text that reads back exactly
    exact_dedup       one document of each group of equal texts
    decontamination   benchmark passages inside documents
    language_id       language of a text by ranked letter n-grams
    html_text         main text of web pages by consensus of each host's pages
    mixing            sources mixed to target shares
    token_store       token ids in compressed bit planes
    near_dedup        groups of documents that share most of their word runs
    license_scan      licence notices and what licence expressions allow
    lexical_search    the best documents for a query's words
    spelling_variants rare words one edit away from frequent ones

Each module has an operator with a general interface and a job that reads the
tables of a folder.  ``words``, ``components`` and ``staging`` hold what they
share.  Nothing outside this package imports it.
"""
