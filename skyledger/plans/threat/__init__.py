"""The asteroid threat classifier: features, training, evaluation and scoring."""
