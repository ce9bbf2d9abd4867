"""Preparation of text corpora for training language models.

Each module holds one operator, a function from DataFrames to DataFrames:

    toxicity            classifier of toxic texts that ignores neutral group mentions
    simhash             near copies of documents by fingerprint distance
    embedding_dedup     near copies of embedding vectors by cosine
    byte_repeats        removal of long byte strings that occur earlier
    passage_repeats     removal of passages of words that occur anywhere else
    mixing              how often to take each document so that domains meet their weights
    bpe                 byte-pair encoding with a compiled word automaton
    sharding            placement of records through fixed virtual slots
    nearest             exact top-k search by inner product
    page_text           main text of web pages
    order_minhash       fingerprints that tell how little editing turns one text into another
    filter_audit        what filters remove, for every order of applying them
    spelling            spelling variants of words, grouped under the usual spelling

``jobs`` applies them to the stored tables.
"""
