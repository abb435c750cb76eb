"""Text and corpus jobs for language-model training data.

Each module holds one operator with its own parameters and outputs, and the
job that applies it to a table of the source folder:

* ``language``     - language identification with calibrated probabilities.
* ``quality``      - document quality from line labels of a random field.
* ``bpe``          - streaming byte-pair encoding and incremental decoding.
* ``token_files``  - entropy-coded token files with parallel decoding.
* ``html_text``    - main text of web pages from a tree model.
* ``warc``         - archives with one compressed member per record.
* ``fingerprints`` - edit-distance fingerprints of whole texts.
* ``near_copies``  - near-duplicate classes from weighted word shingles.
* ``neighbours``   - nearest neighbours through an inverted multi-index.
* ``mixing``       - mixing sources to target weights under a token budget.
* ``manifest``     - a hash tree over all documents, with a proof for each.
* ``spelling``     - spelling variants of words, and their usual form.
* ``licenses``     - license notices, also slightly changed ones.

``storage``, ``columns``, ``sampling`` and ``components`` are shared helpers.
"""
