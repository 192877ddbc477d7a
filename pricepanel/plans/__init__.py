"""Jobs that process prices, names, taxes and distances, merge them, and build reports."""
