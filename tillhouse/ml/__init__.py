"""Feature engineering, customer and seller segmentation, delivery and satisfaction classifiers."""
