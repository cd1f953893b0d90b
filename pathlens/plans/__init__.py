"""Ready-made reports and analyses assembled from the operators."""
