"""Training-data preparation for language models.

Each module holds one operator over a table of texts and, beside it, the job
that applies the operator to the stored tables:

token_files      token ids in ORC files that readers can take stripe by stripe
exact_copies     exact duplicates, found behind a two-pass Bloom filter
page_text        main text of HTML pages by line-block distribution
benchmark_leaks  passages of benchmark items inside documents
license_scan     licence statements by ordered signature rules
repeated_lines   lines that many documents share
near_copies      near duplicates through a token-group matrix
packing          fixed-length training sequences with a controlled source mixture
repeated_spans   byte strings repeated across documents, by suffix sorting
quality_model    text quality learned from positive and unlabelled rows
sentence_pieces  piece encoding that knows the source bytes of every piece, and decoding
centroid_clusters  k-means of embeddings with distance bounds from pivot pairs
hard_negatives   near rows of other labels, by threshold joins over embeddings

Nothing else in the library imports this subpackage.
"""
