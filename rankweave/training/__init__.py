"""Factor model training: stratified gradient descent, least squares and model selection."""
