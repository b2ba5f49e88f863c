"""Preparing text corpora for training language models, as Spark jobs.

Each module holds one operator and the query that applies it to the standard
tables (``documents``, ``pages``, ``embeddings``, ``labels``):

``line_quality``     keep or reject documents by labelling their lines
``line_dedup``       drop lines that many documents share
``phrase_dedup``     remove word passages that occur earlier in the corpus
``jaccard_join``     group near-duplicate documents
``toxicity``         score documents with a sparse linear model
``url_filters``      judge URLs by rules and by the purity of their path template
``mixing``           draw documents from sources to target weights
``packing``          pack tokenised documents into fixed-length sequences
``nearest``          approximate nearest neighbours of vectors
``warc``             write and read web archives in parallel
``conversation_repair``  mend the turn structure of chat conversations
``hard_negatives``   mine vectors of other labels that score almost like an anchor's own
``compression_quality``  score documents by how good and bad texts help to compress them

``text_arrays`` holds the vectorised text helpers the operators share.
"""
