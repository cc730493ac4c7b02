"""Train, save, score and inspect flow models with MLlib."""
