"""Text corpus preprocessing for language model training.

``language_id``      language identification with character-level models
``quality_rules``    threshold-based quality filters on length, symbols, stop words and lines
``url_reputation``   URL allowlists, blocklists and host reputation
``lm_scoring``       text likelihood under a neural language model of the corpus
``near_duplicates``  near-duplicate document clustering
``repeated_text``    deduplication of long repeated passages
``decontamination``  detection of documents that contain benchmark items
``personal_data``    PII such as addresses and card numbers
``secret_scan``      credential detection that distinguishes secrets from widely copied examples
``mixing``           mixing of sources into one stream according to their target weights
``queries``          entry points that apply each step to a directory of tables

Documents are rows with ``doc_id`` and ``text`` columns. IDs may be duplicated or missing: each row
is a separate document. Intermediate tables are written to the ``spark.checkpoint.dir`` directory.
"""
