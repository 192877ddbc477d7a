"""Models trained on the price panel and on labelled name pairs."""
