"""Operators for preparing large language-model training data.

Each module holds one operator over a table of texts, pages or vectors and,
at its end, the query that applies it to a folder of tables:

* ``quality_gam``        - document quality by an additive model of lookup tables
* ``shingle_join``       - near-duplicate classes by an exact n-gram Jaccard join
* ``decontaminate``      - removal of texts that quote or paraphrase benchmarks
* ``bpe_codec``          - byte-level BPE encoding and decoding
* ``url_filter``         - nested allow and block rules for web addresses
* ``bit_sliced``         - exact top-k vector search over bit-sliced vectors
* ``extendible_shards``  - shards under a byte limit by extendible hashing
* ``token_files``        - token ids in seekable, checksummed binary files
* ``warc_files``         - deterministic, deduplicated WARC archives
* ``license_scan``       - licences of files, inherited along directories
* ``ranked_search``      - exact ranked word search over bit-sliced Bloom signatures
* ``repeats``            - passages that earlier documents hold already, cut out
* ``merkle_manifest``    - a Merkle tree over a table, with the proof of every row
"""
