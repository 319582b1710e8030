"""Document classifiers trained on labelled examples."""
