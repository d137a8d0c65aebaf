"""Models trained on data from the store. Each scores every row and is evaluated on a held-out set."""
