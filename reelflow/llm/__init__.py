"""Training-data operators: document scoring, filtering, deduplication, mixing, token output and chat rendering."""
