"""Retail customer data preparation, exploratory reports and segmentation."""
