"""Models for members, claims and questions, fitted with Spark on the full training set."""
