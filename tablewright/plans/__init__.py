"""Jobs and analytics built from the sources, functions and operators."""
