"""Machine learning jobs on customer data: classification, segmentation and recommendations."""
