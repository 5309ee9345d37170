"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents, and a thin query
function that applies it to the ``documents`` table of a folder.

* ``secret_scan``     - find credentials once per distinct text, through a ledger
* ``suffix_tree``     - score texts with a probabilistic suffix tree
* ``token_counts``    - count tokens per document without making token ids
* ``phrase_index``    - find benchmark passages through a positional inverted index
* ``fingerprints``    - order-independent fingerprints that can be updated
* ``near_duplicates`` - near-duplicate groups by circulant MinHash
* ``passages``        - remove passages that repeat across documents
* ``language_id``     - language identification with string kernels
* ``mixing``          - mix sources to target weights by weighted sampling
* ``quality_rules``   - quality scores from a sparse set of rules

``words`` and ``tables`` hold what they share.
"""
