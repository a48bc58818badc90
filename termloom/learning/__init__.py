"""Models of the document-term matrix: clusters, latent components, classifiers and topics.

Each is computed in ``SparseVectors`` passes over the documents with a ``TermMatrix`` as the model,
so neither the documents nor a large model need to fit in the memory of a single process.
"""
