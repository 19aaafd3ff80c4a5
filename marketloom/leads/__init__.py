"""Sales leads: preparation, exploratory reports and conversion models."""
