"""Machine learning jobs: prediction, segmentation, recommendation and record linkage."""
