"""Preparing text for language-model training, as Spark jobs.

* ``fingerprints``  bottom-k sketches of documents and their likeness
* ``neighbours``    nearest vectors by collision counting
* ``bpe``           byte-pair encoding and decoding
* ``extraction``    main text of web pages by wrapper induction
* ``quality``       importance resampling towards good text
* ``near_copies``   Jaccard join of documents, and groups of near copies
* ``sharding``      contiguous shards of near-equal size
* ``toxicity``      toxic text learned from positive and unlabelled examples
* ``url_lists``     allow and block lists as they stood when a page was fetched
* ``mixing``        source mixtures with target weights
* ``chat``          chat logs folded into messages and formatted for training
* ``periodic_runs`` stretches of text that repeat with a period
* ``ranked_search`` the best documents for each of a set of items

``words`` holds the shared NumPy code that hashes words and word n-grams of
whole Arrow columns, and ``tasks`` the small Spark helpers.
"""
