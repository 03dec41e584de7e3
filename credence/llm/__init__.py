"""Operators that prepare text for language-model training.

Each module holds one operator with its own general interface and, beside it,
the job that applies the operator to the tables of a folder:

toxicity         string-kernel classifier of toxic documents
quality          perplexity bands and surface statistics of documents
repeats          removal of passages that occur earlier in the corpus
secrets          detection and redaction of credentials
near_duplicates  groups of nearly equal documents
bits             compression-style probability of texts
licenses         licence phrases and licence texts in documents
contamination    benchmark passages inside documents
packing          documents packed into fixed-length token sequences
archives         WARC archives with one gzip member per record
token_records    token sequences in framed binary records with an offset index
prefixes         openings that conversations share, as a prefix trie
alignment        tokens of one tokenizer aligned with those of another
words            byte-level word splitting and hashing shared by the above
"""
