"""PCA whitening of embeddings, fitted on the full dataset."""
