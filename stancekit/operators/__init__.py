"""DataFrame operators: annotation preparation, sampling, labelling, scoring."""
